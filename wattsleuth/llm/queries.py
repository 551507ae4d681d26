"""Queries that run the corpus operators with production settings on tables in a data directory.

When an operator's output is as large as the corpus, the query returns a checksum instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from wattsleuth.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from wattsleuth.llm.frames import text_or_empty
from wattsleuth.llm.language import fit_languages, identify_languages
from wattsleuth.llm.mixing import Mixture, fit_domains, mix_domains
from wattsleuth.llm.near_dedup import ChosenPathConfig, find_near_duplicates
from wattsleuth.llm.packing import Packing, pack_documents
from wattsleuth.llm.secret_scan import SECRET_PATTERNS, ScanRules, scan_secrets
from wattsleuth.llm.sharding import assign_shards
from wattsleuth.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from wattsleuth.llm.token_store import write_token_store
from wattsleuth.llm.tokens import resolve_tokenizer_path
from wattsleuth.sources import scratch

SHARDS = 16
SEQUENCE_LENGTH = 2048
# Training mix: target token share per domain, and total size as a fraction of the corpus.
DOMAIN_WEIGHTS = {"clean": 0.90, "low_quality": 0.06, "toxic": 0.04}
MIX_VOLUME = 0.8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_mix(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit on `quality` and `toxic` labels; downsample toxic and low-quality text, never upsample."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("quality") == 1) & (col("toxic") == 0), "clean")
    )
    model = fit_domains(docs, labels.select("doc_id", domain.alias("domain")))
    return mix_domains(docs, model, DOMAIN_WEIGHTS, MIX_VOLUME, max_rate=1.0)


def pack_training_sequences(docs: DataFrame) -> Packing:
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return pack_documents(docs, tokenizer_path, end_id=1, capacity=SEQUENCE_LENGTH)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-balanced shard and slot. Adding a shard would reassign rows."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def wavelet_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch.scratch_path(spark, "tokens")
    store = write_token_store(
        docs, path, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of pattern findings, plus the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [rule.kind for rule in SECRET_PATTERNS]
    docs = read_table(spark, data_dir, "documents")
    return scan_secrets(docs, ScanRules(whole_matches=True)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    packing = pack_training_sequences(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    pieces = packing.pieces.select(
        "piece", "doc_id", "start", "length", checksum, "doc_tokens"
    )
    return pieces.join(packing.placements, "piece").drop("piece")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vectors with cosine similarity >= 0.98 within each label."""
    vectors = read_table(spark, data_dir, "embeddings")
    components = find_near_duplicate_vectors(
        vectors, EmbeddingDedupConfig(threshold=0.98)
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = find_near_duplicates(
        docs, ChosenPathConfig(shingle_words=4, threshold=0.8)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the training mix."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    mixture = build_training_mix(docs, labels)
    posteriors = {
        name: col("posteriors")[idx] for idx, name in enumerate(mixture.domains)
    }
    probs = (
        posteriors.get(name, lit(0.0)).alias(f"p_{name}") for name in DOMAIN_WEIGHTS
    )
    return mixture.rows.select(
        "doc_id", "source", "n_tokens", "domain", *probs, "rate", "copies"
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and cleaned-text hash."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), SubstringDedupConfig(window=20)
    )
    normalized = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string")) % 4
    predictions = identify_languages(docs, fit_languages(docs.filter(fold != 2)))
    held_out = fold.eqNullSafe(2).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")
