"""Test the queries on the smallest dataset and the pipeline on a synthetic corpus."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_same_rows, frame, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
)
from wattsleuth.llm import queries, queries_sql
from wattsleuth.llm.frames import checkpoint
from wattsleuth.llm.tokens import resolve_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet").to_pandas().set_index("doc_id")
    )


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "text_duplicates", "repeated_phrases"]
)
def test_deduplication_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_checksums_match_texts_and_token_ids(spark, data_dir, corpus):
    def tokenize(tokenizer_name, end_id):
        encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode
        return corpus.text.map(
            lambda text: np.array([*encode(text).ids, end_id], "<u4")
        )

    shards = queries.balanced_shards(spark, data_dir).select("doc_id", "text_crc32")
    assert (
        dict(shards.collect()) == corpus.text.map(str.encode).map(zlib.crc32).to_dict()
    )
    token_store = queries.wavelet_token_store(spark, data_dir).select(
        "doc_id", "ids_crc32"
    )
    assert (
        dict(token_store.collect())
        == tokenize("word_bpe_49k.json", 2).map(zlib.crc32).to_dict()
    )
    token_ids = tokenize("byte_bpe_50k.json", 1)
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start :][: p.length]) == p.ids_crc32
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == token_ids.map(len).sum()


def test_language_accuracy_on_held_out_documents(spark, data_dir, corpus):
    held_out = queries.language_predictions(spark, data_dir).where("held_out").collect()
    expected_ids = {n for n in corpus.index if zlib.crc32(b"%d" % n) % 4 == 2}
    assert {row.doc_id for row in held_out} == expected_ids
    assert (
        np.mean([row.lang_pred == corpus.lang[row.doc_id] for row in held_out]) > 0.95
    )


def test_domain_mix_matches_target_weights(spark, data_dir):
    mix = queries.domain_mix(spark, data_dir).toPandas()
    expected_tokens = mix.rate * mix.n_tokens
    shares = {
        name: expected_tokens @ mix[f"p_{name}"] / expected_tokens.sum()
        for name in queries.DOMAIN_WEIGHTS
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.01)


def test_secret_findings_are_sorted_by_start_then_kind(spark, tmp_path):
    # Fake token for testing.
    text = "é token=0f3a7c1e5b8d2946a1c9e7b35d80f264"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_findings(spark, str(tmp_path)).first()
    assert (result.n_assign, result.n_access, result.n_hex) == (1, 0, 1)
    assert result.spans == "assign:2:40,hex:8:40,entropy_base64:8:40,entropy_hex:8:40"


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    # Fake credentials for testing.
    text = f"😀 password=short API_KEY' : 'abcdef' secret=AKIA{'A1' * 8}"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_findings(spark, str(tmp_path)).first()
    assert (result.n_assign, result.n_access, result.n_hex) == (2, 1, 0)
    assert result.spans == "assign:17:35,assign:37:64,access:44:64"
    assert result.base_sha256 == hashlib.sha256(result.spans.encode()).hexdigest()


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(21)
    alphabets = {"aa": "abcdefgh", "bb": "mnopqrst"}
    languages = rng.choices(list(alphabets), k=120)
    # Make every third text toxic and add a fake password to one text.
    texts = [random_text(rng, 120, alphabets[name]) for name in languages]
    texts[::3] = [text + " you fool" * 9 for text in texts[::3]]
    texts[1] += " password = hunter2hunter2"
    rows = [(n, text, languages[n], "web", len(text)) for n, text in enumerate(texts)]
    rows += [
        (200, mutate_text(rng, texts[2], 1), None, None, None),
        (None, *rows[4][1:]),
        rows[5],
    ]
    rows += [(201, None, "aa", "web", None), (202, "12 345", "bb", "web", 6)]
    labels = [(n, 1, int(n % 3 == 0)) for n in range(90)] + [
        (None, None, None),
        (100, None, None),
    ]
    frame(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    input_df = docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "rate", "copies", "kept", "score"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = checkpoint(stage(spark, docs, str(tmp_path)))
        results[name] = docs.collect()

    assert len(results["language_id"]) == len(rows) - 2
    assert sorted(row.doc_id for row in results["near_dedup"]) == list(range(120))
    (redacted,) = (
        row for row in results["secret_scan"] if row.text != texts[row.doc_id]
    )
    assert redacted.text.endswith("password = <SECRET>") and redacted.n_chars == len(
        redacted.text
    )
    sampled_texts = {row.doc_id: row.text for row in results["domain_mix"]}
    assert (
        sum(n % 3 == 0 for n in sampled_texts) < 10
        and sum(n % 3 != 0 for n in sampled_texts) == 80
    )
    decode = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")).decode
    decoded_texts = {
        p.doc_id: decode(np.frombuffer(p.token_ids, "<u4")[:-1])
        for p in results["packing"]
    }
    assert decoded_texts == sampled_texts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_labels(
    spark, tmp_path, name, stage
):
    frame(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(*row, None, None, None) for row in [*EDGE_CASE_ROWS, (1, "la " * 400_000)]]
    results = stage(
        spark, frame(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)
    ).collect()
    if name == "packing":
        assert Counter(row.doc_id for row in results if row.start == 0) == Counter(
            r[0] for r in rows
        )
    elif name == "domain_mix":
        assert Counter() < Counter(results) <= Counter(rows)
    else:
        assert Counter(results) == Counter(set(rows) if name == "near_dedup" else rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        frame(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).collect() == []
