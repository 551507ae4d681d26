import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattsleuth.llm.ordering import document_order, range_partition_and_sort
from wattsleuth.llm.sharding import assign_shards, write_shards


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 60)))
        for doc_id in rng.sample(range(5000), 400)
    ]
    rows += EDGE_CASE_ROWS + [(77, "hot")] * 200
    docs = with_conflicting_columns(documents(spark, rows), "shard", "slot", "size")
    sharded_rows = sorted(
        assign_shards(docs, 7).collect(), key=lambda row: (row.shard, row.slot)
    )

    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert_conflicting_columns_preserved(sharded_rows)
    ids = [row.doc_id for row in sharded_rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    offset, row_counts, shard_sizes = 0, Counter(), Counter()
    for row in sharded_rows:
        assert (row.byte_offset, row.slot) == (offset, row_counts[row.shard])
        assert row.size == len((row.text or "").encode()) + 1
        offset += row.size
        row_counts[row.shard] += 1
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(7))
    assert all(
        abs(size - offset / 7) <= max(row.size for row in sharded_rows)
        for size in shard_sizes.values()
    )


def test_oversized_document_is_assigned_to_shard_by_midpoint(spark):
    sharded_df = assign_shards(
        documents(spark, [(1, "a"), (2, "b" * 3_000_000), (3, "c")]), 3
    )
    assignments = sorted(sharded_df.select("doc_id", "shard", "slot").collect())
    assert assignments == [(1, 0, 0), (2, 1, 0), (3, 2, 0)]


def test_duplicate_rows_do_not_skew_partitions(spark):
    partitioned_df = range_partition_and_sort(
        documents(spark, [(1, "same")] * 800), document_order()
    )
    assert (
        max(
            row[1]
            for row in partitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "text") for n in range(10)]), 2, str(tmp_path / "shards")
    )
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert sorted(row.doc_id for row in second_shard_df.collect()) == [5, 6, 7, 8, 9]
