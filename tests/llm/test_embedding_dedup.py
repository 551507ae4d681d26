import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import frame
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    expected_component_ids,
    with_conflicting_columns,
)
from wattsleuth.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from wattsleuth.llm.vector_codes import Quantizer

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def brute_force_dedup(rows):
    def normalize(vector, label):
        if label is None or any(vector is invalid for invalid in INVALID_EMBEDDINGS):
            return None
        values = np.array(vector, np.float32).astype(float)
        return values / np.linalg.norm(values)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]

    def is_linked(i, j):
        left, right = unit_vectors[i], unit_vectors[j]
        if i == j or left is None or right is None:
            return False
        return (
            rows[i][2] == rows[j][2]
            and len(left) == len(right)
            and left @ right >= 0.98
        )

    link_counts = [
        sum(is_linked(i, j) for j in range(len(rows))) for i in range(len(rows))
    ]
    results = zip(ids, link_counts, expected_component_ids(ids, is_linked))
    return Counter(
        (vec_id, count, min_id, vec_id == min_id) for vec_id, count, min_id in results
    )


@pytest.mark.parametrize("block_rows", [1024, 24])
def test_near_duplicate_vectors_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(11)
    centroids = rng.normal(size=(60, 48))[[*rng.integers(60, size=200), *[0] * 100]]
    points = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.22, (300, 1)
    )
    ids = rng.permutation(300).tolist()
    rows = [(n, point, int(n % 7 == 0)) for n, point in zip(ids, points.tolist())]
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (400, rows[2][1], None),
        (401, rows[2][1], None),
    ]
    rows += [(402, [1.0], 0), (403, [3e38], 0), (404, [-1.0], 0), (405, [1.0, 0.0], 0)]
    rows += [
        (500 + n, vector, 0) for n, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ] + [(None, None, None)]

    vectors = with_conflicting_columns(
        frame(spark, rows, VECTORS_SCHEMA), "kept", "n_links"
    )
    results = find_near_duplicate_vectors(
        vectors, EmbeddingDedupConfig(block_rows=block_rows)
    ).collect()
    actual = Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in results
    )
    assert actual == brute_force_dedup(rows)
    assert_conflicting_columns_preserved(results, skip=["label"])


def test_similarity_estimates_are_unbiased_and_cutoff_prunes_unrelated_vectors():
    pair = np.zeros((2, 100))
    pair[0, 0], pair[1, :2] = 1, (0.98, math.sqrt(1 - 0.98**2))
    estimates = []
    for seed in range(200):
        codes = Quantizer(100, seed).encode(pair)
        estimates.append(codes.estimates([0], [1]).item())
        assert 0.8 < codes.cutoffs(0.98, 1e-6)[0] < estimates[-1]
    assert np.mean(estimates) == pytest.approx(0.98, abs=0.004)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(frame(spark, [], VECTORS_SCHEMA)).collect() == []
