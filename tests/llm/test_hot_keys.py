"""Test that AQE splits skewed joins when one key has a third of the rows and broadcast is off."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import physical_plan
from wattsleuth.llm.exhaustive import flag_outside_largest_component
from wattsleuth.llm.frames import checkpoint, join_lookup

ROWS = 30_000


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    group_expr = "if(id % 3 = 0, -1, id DIV 30) AS group"
    return spark.range(ROWS, numPartitions=8).selectExpr("id AS node", group_expr)


def test_join_lookup_uses_skew_join_for_hot_key(rows):
    joined_df = join_lookup(
        rows, col("group"), checkpoint(rows.groupBy("group").count()), "totals"
    )
    group_sizes = {(row.group < 0, row.totals["count"]) for row in joined_df.collect()}
    assert group_sizes == {(True, ROWS // 3), (False, 20)}
    assert "skew=true" in physical_plan(joined_df)


def test_flag_outside_largest_component_uses_skew_join_for_hot_key(rows):
    root_expr = "if(node % 5 = 0, node, -1) AS root"
    flagged_df = flag_outside_largest_component(
        rows.selectExpr("*", "16L AS blocks", root_expr)
    )
    actual = sorted((row.node, row.is_stray) for row in flagged_df.collect())
    assert actual == [(node, node % 5 == 0) for node in range(ROWS)]
    assert "skew=true" in physical_plan(flagged_df)
