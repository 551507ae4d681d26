"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory containing the
`documents` and `labels` tables. Every stage except the last preserves the input schema. All stages
accept null ids, null fields and duplicate rows, and return an empty result for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wattsleuth.llm.frames import store
from wattsleuth.llm.language import fit_languages, filter_by_language
from wattsleuth.llm.near_dedup import ChosenPathConfig, drop_near_duplicates
from wattsleuth.llm.packing import assemble_sequences
from wattsleuth.llm.queries import (
    SEQUENCE_LENGTH,
    read_table,
    build_training_mix,
    pack_training_sequences,
)
from wattsleuth.llm.secret_scan import redact_secrets
from wattsleuth.sources import scratch


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column.

    A document's own `lang` may be null. Texts that are null, ambiguous or have no letters are
    dropped. If no document has a language label, no classifier can be trained and all are kept.
    """
    model = fit_languages(docs)
    return filter_by_language(docs, model) if model.languages else docs


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id in each group.

    Texts without words never match other texts and are kept.
    """
    return drop_near_duplicates(docs, ChosenPathConfig(shingle_words=5, threshold=0.8))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, recomputing `n_chars` where the text changed."""
    return redact_secrets(docs, length_column="n_chars")


def domain_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix without replacement, downsampling toxic and low-quality rows."""
    return build_training_mix(docs, read_table(spark, sf_dir, "labels")).sample()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's `token_ids` into pieces, assigning each a `sequence_id` and `offset`."""
    pieces = pack_training_sequences(docs).placed_pieces()
    return pieces.withColumn("ids_crc32", crc32("token_ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("domain_mix", domain_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch.scratch_path(spark, name)
        with scratch.scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    with scratch.scratch_scope(spark):
        sequences = assemble_sequences(run(spark, args.data_dir), SEQUENCE_LENGTH)
        store(sequences, args.output)


if __name__ == "__main__":
    main()
