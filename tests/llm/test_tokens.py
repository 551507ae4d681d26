import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattsleuth.llm import tokens
from wattsleuth.llm.token_store import TokenStore, write_token_store
from wattsleuth.llm.tokens import Encoder, resolve_tokenizer_path
from wattsleuth.llm.wavelet import WaveletMatrix

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_CHARS = [*" \n\t\u00a0\u2003\u3000\u0085\x1c'sa1.é\u0301Σж😀<"]
EDGE_CASE_CHARS += ["  ", "<|endoftext|>", "'ll", "=\u0338"]


@cache
def encoders(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_encoder_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join),
        min_size=1,
    )
)
@example(["ends with a blank line\n\n", "next"])
@example([" lower case divides\nİstanbul into three words, unlike Ærøskøbing 東京 ªb"])
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_encoder_matches_tokenizer(*encoders(name), texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_each_distinct_word_is_encoded_once(name):
    encoder, _ = encoders(name)
    initial_cache_size = encoder.remembered_words
    encoder.encode(pa.array([" zyxwv vwxyz" * 100]))
    assert encoder.remembered_words == initial_cache_size + 2


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 100)
    for seed in (1, 2, 1):
        assert_encoder_matches_tokenizer(
            *encoders("byte_bpe_50k.json"), [random_text(random.Random(seed), 50)]
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_alphabetic_added_token_does_not_shift_ids_between_words(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.add_tokens(["zq"])
    assert_encoder_matches_tokenizer(
        Encoder(tokenizer.to_str()), tokenizer, [" azq", " bzqc", " d"]
    )


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Strip()
    assert_encoder_matches_tokenizer(
        Encoder(tokenizer.to_str()), tokenizer, ["two words", " of the "]
    )


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 63, 511, 512, 513, 2000]),
    st.sampled_from([1, 2, 9, 50_000, 200_000]),
)
def test_wavelet_matrix_queries_match_numpy(length, alphabet_size):
    values = np.random.default_rng(length).integers(alphabet_size, size=length)
    original = WaveletMatrix.build(values)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {0, alphabet_size - 1, 4 * alphabet_size, -1, *values[:5].tolist()}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        start, stop = length // 3, length - length // 5
        assert matrix.count(value, start, stop) == np.sum(values[start:stop] == value)


def test_token_store_round_trip_counts_and_lookups(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(2)
    path = tmp_path / "store"
    name = "word_bpe_49k.json"
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 80)))
        for doc_id in rng.sample(range(900), 150)
    ]
    rows += [*EDGE_CASE_ROWS, (950, random_text(rng, 20_000))]
    docs = with_conflicting_columns(documents(spark, rows), "start", "shard")
    write_token_store(
        docs, str(path), resolve_tokenizer_path(name), end_id=2, shard_tokens=1500
    )
    store = TokenStore(spark, str(path))

    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4").tolist()))
        for row in stored_rows
    ]
    encode = encoders(name)[1].encode
    assert Counter(actual) == Counter(
        (doc_id, (*encode(text or "").ids, 2)) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda x: (x is None, x or 0)
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(r.n_tokens for r in stored_rows)]
    )[:-1].tolist()
    assert len(list(path.glob("shards/*.parquet"))) == store.shards.count() > 8

    flat_tokens = [
        (token, doc_id, offset)
        for doc_id, ids in actual
        for offset, token in enumerate(ids)
    ]
    corpus = [
        (token, position, doc_id, offset)
        for position, (token, doc_id, offset) in enumerate(flat_tokens)
    ]
    query_tokens = [2, corpus[40][0], 49_000]
    positions = [0, 1499, 1500, len(corpus) - 1]
    assert set(store.occurrences(query_tokens).collect()) == {
        entry for entry in corpus if entry[0] in query_tokens
    }
    token_counts = Counter(token for token, *_ in corpus)
    assert dict(store.counts(query_tokens).collect()) == {
        token: token_counts[token] for token in query_tokens
    }
    lookup_rows = store.tokens_at([*positions, len(corpus)]).collect()
    assert set(lookup_rows) == {corpus[position] for position in positions}
    assert store.tokens_at([-1, len(corpus)]).collect() == []


def test_token_store_reads_avoid_shuffle_and_push_down_filters(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = documents(spark, [(doc_id, "a") for doc_id in range(80)])
    path = str(tmp_path / "store")
    store = write_token_store(
        docs, path, resolve_tokenizer_path("word_bpe_49k.json"), 2, shard_tokens=8
    )
    assert "Exchange" not in physical_plan(store.documents())

    boundary = store.shards.filter("part = 3 AND part_start = 0").first().start
    for position, part in [(boundary - 1, 2), (boundary, 3)]:
        lookup_df = store.tokens_at([position])
        assert f"EqualTo(part,{part})" in physical_plan(lookup_df)
        assert [(row.doc_id, row.offset) for row in lookup_df.collect()] == [
            divmod(position, 2)
        ]


def test_empty_input_produces_empty_store(spark, tmp_path):
    path = str(tmp_path / "store")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    assert (
        write_token_store(documents(spark, []), path, tokenizer_path, 2)
        .documents()
        .collect()
        == []
    )
