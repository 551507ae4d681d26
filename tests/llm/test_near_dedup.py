import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    random_text,
    expected_component_ids,
    with_conflicting_columns,
    split_words,
)
from wattsleuth.llm import shingles
from wattsleuth.llm.components import connected_components
from wattsleuth.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = split_words((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_dedup(rows, width):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingle_set(text, width) for _, text in rows]

    def is_linked(i, j):
        return sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])

    results = zip(ids, map(len, sets), expected_component_ids(ids, is_linked))
    return Counter(
        (doc_id, size, min_id, doc_id == min_id) for doc_id, size, min_id in results
    )


def outcome(rows):
    return Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(6)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(100)]
    texts += [
        mutate_text(rng, text, rng.randint(1, 3)) for text in texts if len(text) > 400
    ]
    chain = [random_text(rng, 100)]
    for _ in range(20):
        chain.append(mutate_text(rng, chain[-1], 2))
    # Sharing 40 of 50 shingles is exactly at the Jaccard threshold; 39 of 50 is just below it.
    at_threshold = random_text(rng, 53).split()
    below_threshold = random_text(rng, 53).split()
    texts += [
        *chain,
        *map(
            " ".join,
            (at_threshold, at_threshold[:43], below_threshold, below_threshold[:42]),
        ),
    ]
    long_text = random_text(rng, 30_000)
    texts += [
        long_text,
        mutate_text(rng, long_text, 50),
        "Two Words",
        "two\n\twords ",
        "two",
        "Été",
        "été",
    ]
    rows = (
        list(zip(rng.sample(range(9000), len(texts)), texts))
        + EDGE_CASE_ROWS
        + [(None, texts[0])]
    )

    docs = with_conflicting_columns(documents(spark, rows), "kept", "component_id")
    results = find_near_duplicates(docs, ChosenPathConfig(shingle_words=4)).collect()
    assert outcome(results) == brute_force_dedup(rows, 4)
    assert_conflicting_columns_preserved(results)


def test_groups_spanning_multiple_tasks_match_brute_force(spark, at_scale):
    rng = random.Random(7)
    dense_base = random_text(rng, 150)
    sparse_base = random_text(rng, 120)
    shared_prefix = random_text(rng, 40)
    texts = [mutate_text(rng, dense_base, 1) for _ in range(120)] + [dense_base] * 100
    texts += [mutate_text(rng, sparse_base, rng.randint(1, 4)) for _ in range(90)]
    texts += [mutate_text(rng, text, 1) for text in texts[-30:]]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(3, 150))}" for _ in range(90)
    ]
    rows = list(zip(rng.sample(range(9000), len(texts)), texts))
    config = ChosenPathConfig(leaf_size=32, block_texts=6)
    results = find_near_duplicates(documents(spark, rows), config).collect()
    assert outcome(results) == brute_force_dedup(rows, 5)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(8)
    text = random_text(rng, 200)
    expected = [(3, mutate_text(rng, text, 1)), *dict.fromkeys(EDGE_CASE_ROWS)]
    rows = [
        (5, text),
        (None, text),
        (4, text.upper()),
        *expected,
        (9004, "the very same row"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_estimates_match_expected_mean_and_stddev():
    rng, estimates = random.Random(9), []
    for _ in range(300):
        words = random_text(rng, 104).split()
        sets = shingles.compute_shingle_sets(
            pa.array([" ".join(words), " ".join(words[:84])]), 5
        )
        sketches = shingles.pack_sketches(shingles.minhash_signatures(*sets))
        estimates.append(shingles.estimated_similarity(sketches)[0, 1])
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx(shingles.similarity_stddev(0.8), rel=0.15)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(10).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    results = connected_components(
        frame(spark, edges, "node long, root long")
    ).collect()
    expected_star = [(node, 100) for node in (*range(101, 300), 500)]
    assert sorted(results) == [(node, 0) for node in range(1, 60)] + expected_star
