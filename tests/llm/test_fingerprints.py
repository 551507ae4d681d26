import random

import pytest
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from tests.helpers import frame
from tests.llm.corpus import random_text
from wattsleuth.llm.fingerprints import (
    CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)

VERSIONS_SCHEMA = "old string, new string"


def paragraph_digests(column):
    lines = transform(split(coalesce(column, lit("")), "\n"), lambda line: trim(line))
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(20)
    rows = [(None, None), ("", "é"), ("a\n\n a \nb", "b\na"), ("x", None)]
    for num_shared, max_changes in [(5, n % 30) for n in range(120)] + [
        (20_000, 2),
        (0, 3000),
    ]:
        common = [random_text(rng, 3) for _ in range(num_shared)]
        old, new = (
            common + [random_text(rng, 3) for _ in range(rng.randint(0, max_changes))]
            for _ in "ab"
        )
        rows.append(("\n".join(old), "\n".join(new)))
    return frame(spark, rows + rows[:10], VERSIONS_SCHEMA)


def test_peeling_recovers_exact_paragraph_diff(versions):
    columns = (
        paragraph_digests("old"),
        paragraph_digests("new"),
        compare_versions("old", "new"),
    )
    rows = [
        (set(old), set(new), diff)
        for old, new, diff in versions.select(*columns).collect()
    ]
    for old, new, diff in rows:
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
    cell_counts = [diff.cells for _, _, diff in rows]
    assert min(cell_counts) == CELLS and max(cell_counts) > 1000


def test_stored_fingerprints_decode_unless_diff_exceeds_capacity(versions):
    comparison = compare_fingerprints(fingerprint("old"), fingerprint("new"))
    for stored_diff, full_diff in versions.select(
        comparison, compare_versions("old", "new")
    ).collect():
        assert stored_diff == (full_diff if full_diff.cells == CELLS else None)
    null_comparison = compare_fingerprints(fingerprint("old"), lit(None).cast("string"))
    assert {row[0] for row in versions.select(null_comparison).collect()} == {None}


def test_comparison_can_be_retried_per_row_with_larger_fingerprints(versions):
    def build_sketch(column):
        fits_default = col("full.cells") == CELLS
        return when(fits_default, fingerprint(column)).otherwise(
            fingerprint(column, 2 * CELLS)
        )

    df = versions.withColumn("full", compare_versions("old", "new"))
    retried = compare_fingerprints(build_sketch("old"), build_sketch("new"))
    one_sided = compare_fingerprints(fingerprint("old"), build_sketch("new"))
    results = df.select("full", retried, one_sided).collect()
    assert {CELLS, 2 * CELLS} < {full_diff.cells for full_diff, _, _ in results}
    for full_diff, retried_diff, one_sided_diff in results:
        assert retried_diff == (full_diff if full_diff.cells <= 2 * CELLS else None)
        assert one_sided_diff == (full_diff if full_diff.cells == CELLS else None)


def test_fingerprint_has_fixed_size_and_depends_only_on_paragraph_set(versions):
    rows = versions.select(
        sort_array(paragraph_digests("old")), fingerprint("old")
    ).collect()
    pairs = {(tuple(digests), sketch) for digests, sketch in rows}
    assert len(pairs) == len(dict(pairs)) == len({sketch for _, sketch in pairs})
    assert len({len(sketch) for _, sketch in pairs}) == 1


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = frame(spark, [], VERSIONS_SCHEMA)
    assert (
        empty_df.select(fingerprint("old"), compare_versions("old", "new")).collect()
        == []
    )
