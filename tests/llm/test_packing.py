import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattsleuth.llm.cutting_stock import first_fit, plan_patterns, solve_relaxation
from wattsleuth.llm.packing import assemble_sequences, pack_documents
from wattsleuth.llm.tokens import resolve_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 20) | st.integers(1, 10**11)))
def test_patterns_meet_demand_exactly_within_capacity(histogram):
    placed_counts = Counter()
    for pattern in plan_patterns(histogram, 60):
        assert sum(size * count for size, count in pattern.counts.items()) <= 60
        placed_counts.update(
            {size: count * pattern.bins for size, count in pattern.counts.items()}
        )
    assert placed_counts == histogram


def test_lp_relaxation_reaches_known_optimum():
    """The cutting-stock example in Chvátal's "Linear Programming" needs 452.25 rolls."""
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211]) * 1000
    _, bin_counts = solve_relaxation(sizes, demand, 100, tolerance=0, max_rounds=50)
    assert bin_counts.sum() == pytest.approx(452_250, abs=1)


def test_plan_beats_first_fit_decreasing_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    greedy_plan = first_fit(
        np.array([*histogram]), np.array([*histogram.values()]), 100
    )
    assert sum(bins for _, bins in greedy_plan) == 1100
    assert sum(pattern.bins for pattern in plan_patterns(histogram, 100)) == 900


def test_packs_each_token_once_with_high_utilization(spark):
    rng = random.Random(3)
    rows = [(doc_id, random_text(rng, rng.randint(1, 70))) for doc_id in range(300)]
    rows += [*EDGE_CASE_ROWS, (950, random_text(rng, 5000)), *[(5, "hot")] * 150]
    docs = with_conflicting_columns(documents(spark, rows), "size", "length", "piece")
    packing = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=1, capacity=256, classes=128
    )
    pieces = packing.placed_pieces().orderBy("sequence_id", "offset").collect()

    encode = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER)).encode
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text or "").ids, 1], "<u4")
        starts = range(0, len(ids), 256)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in starts
        )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, p.token_ids) for p in pieces)
        == expected
    )

    sequence_bytes = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece.offset == len(sequence_bytes[piece.sequence_id])
        assert (
            4 * piece.length == len(piece.token_ids)
            and piece.offset + piece.length <= 256
        )
        sequence_bytes[piece.sequence_id] += piece.token_ids
    assert list(sequence_bytes) == list(range(len(sequence_bytes)))
    assert sum(piece.length for piece in pieces) > 0.98 * 256 * len(sequence_bytes)
    padded = {
        sequence_id: ids.ljust(1024, b"\0")
        for sequence_id, ids in sequence_bytes.items()
    }
    sequences = assemble_sequences(packing.placed_pieces(), 256).collect()
    assert {row.sequence_id: row.token_ids for row in sequences} == padded


def test_empty_input_returns_no_sequences(spark):
    packing = pack_documents(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER), end_id=1
    )
    assert assemble_sequences(packing.placed_pieces(), 2048).collect() == []
