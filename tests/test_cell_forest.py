"""Test large-scale forest training, which aggregates rows into cells but still bags per row."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import least, lit, pmod, xxhash64

from tests.helpers import assert_same_rows, values
from wattsleuth.models import cell_forest, leaf_index, store
from wattsleuth.models.training import Forest, fit, prepare_training_rows

CELL_FOREST = Forest(trees=6, max_depth=3, merge_above=0)


@pytest.fixture(scope="module")
def rows(spark):
    x, y, noise = (pmod(xxhash64(lit(name), "id"), lit(30)) for name in "xyz")
    label = (2 * x + y + noise > 85).cast("int")
    df = spark.range(20_000).withColumns({"x": x, "y": y, "inspected": label})
    return df.withColumnRenamed("id", "row_no")


def test_forest_training_does_not_downsample_large_input(spark):
    df = spark.range(6_000_000).selectExpr(
        "id AS row_no", "int(id % 50 = 0) AS inspected"
    )
    assert prepare_training_rows(df, Forest()).count() == 6_000_000


def test_large_fit_bootstraps_rows_within_cell_independently(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("fitted by row")
    )
    # The 600,000 normal rows share one cell; each of the 10,000 violations has its own cell.
    feature_exprs = (
        "if(id < 10000, id % 100, 0) AS x",
        "if(id < 10000, id DIV 100, 0) AS y",
    )
    df = spark.range(610_000).selectExpr(
        "id AS row_no", "int(id < 10000) AS inspected", *feature_exprs
    )
    store.save_model(spark, fit(df, ["x", "y"], Forest(max_depth=1)), str(tmp_path))
    roots = (
        store.load_catalogue(spark, str(tmp_path)).nodes.where("node_id = 0").toPandas()
    )
    assert len(roots) == 100
    for sample_counts, class_size in ((roots.w0, 600_000), (roots.w1, 10_000)):
        assert sample_counts.mean() == pytest.approx(
            class_size, abs=0.4 * class_size**0.5
        )
        assert sample_counts.std() == pytest.approx(class_size**0.5, rel=0.25)


def test_cell_forest_matches_mllib_without_random_sampling(rows, monkeypatch):
    build_estimator = Forest.estimator
    deterministic_params = {"bootstrap": False, "featureSubsetStrategy": "2"}
    monkeypatch.setattr(
        Forest,
        "estimator",
        lambda *args: build_estimator(*args).setParams(**deterministic_params),
    )
    monkeypatch.setattr(cell_forest, "BLOCK_CELLS", 300)
    monkeypatch.setattr(cell_forest, "NODES_PER_PASS", 7)
    learner = Forest(trees=2, max_depth=5, balanced=True)
    row_model = fit(rows, ["x", "y"], learner)
    cell_model = fit(rows, ["x", "y"], replace(learner, merge_above=0))
    expected, actual = (model.pipeline.stages[-1] for model in (row_model, cell_model))
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    np.testing.assert_allclose(actual.featureImportances, expected.featureImportances)
    assert_same_rows(cell_model.score(rows), row_model.score(rows))


def test_cell_forest_is_independent_of_input_partitioning(rows, monkeypatch):
    monkeypatch.setattr(cell_forest, "BLOCK_CELLS", 300)
    baseline_model, repartitioned_model = (
        fit(df, ["x", "y"], CELL_FOREST) for df in (rows, rows.repartition(5))
    )
    assert_same_rows(repartitioned_model.score(rows), baseline_model.score(rows))


@pytest.mark.parametrize("only", ["inspected = 0", "row_no = 1"])
def test_single_class_input_produces_constant_model(rows, only):
    model = fit(
        rows.where(only).withColumn("inspected", lit(0)), ["x", "y"], CELL_FOREST
    )
    assert set(values(model.score(rows), "probability", "predicted")) == {(0, 0)}


def test_cells_are_stored_with_single_packed_key(rows, stored_columns):
    fit(rows, ["x", "y"], CELL_FOREST)
    assert stored_columns == [["_key0", "_rows"]]


def test_packing_features_into_multiple_keys_produces_same_forest(
    rows, monkeypatch, stored_columns
):
    single_key_model = fit(rows, ["x", "y"], CELL_FOREST)
    monkeypatch.setattr(cell_forest, "KEY_BITS", 10)
    assert_same_rows(
        fit(rows, ["x", "y"], CELL_FOREST).score(rows), single_key_model.score(rows)
    )
    assert stored_columns[-1] == ["_key0", "_key1", "_rows"]


@pytest.mark.parametrize("bitmap_nodes", [0, 2])
def test_tree_traversal_matches_bitmap_lookup(rows, monkeypatch, bitmap_nodes):
    monkeypatch.setattr(cell_forest, "NODES_PER_PASS", 5)
    mixed_cardinality_df = rows.withColumn("y", least("y", lit(24)))
    learner = replace(CELL_FOREST, max_depth=4)
    bitmap_model = fit(mixed_cardinality_df, ["x", "y"], learner)
    monkeypatch.setattr(cell_forest, "BITMAP_NODES", bitmap_nodes)
    assert_same_rows(
        fit(mixed_cardinality_df, ["x", "y"], learner).score(rows),
        bitmap_model.score(rows),
    )


def test_leaf_lookup_reuses_buffer_across_chunks():
    columns = (
        "tree_id node_id feature_index threshold left_child right_child w0 w1".split()
    )
    stump = [
        (0, 0, 0, 700, 1, 2, 1, 1),
        (0, 1, -1, 0, -1, -1, 1, 0),
        (0, 2, -1, 0, -1, -1, 0, 1),
    ]
    index = leaf_index.LeafIndex(pd.DataFrame(stump, columns=columns), 1)
    x = np.arange(2 * leaf_index.CHUNK_ROWS + 5.0)
    chunk_results = []
    for chunk, slots in index._find([pa.array(x)]):
        np.testing.assert_array_equal(slots[:, 0], x[chunk] > 700)
        chunk_results.append(slots)
    assert sum(map(len, chunk_results)) == len(x)
    assert all(np.shares_memory(slots, chunk_results[0]) for slots in chunk_results)
