"""Exact, skew-aware window functions over accounts of any size, using a single shuffle.

`Window.partitionBy(account)` sends a whole account to one task, and a collective account can hold
a third of all readings. `Series` therefore splits these hot keys into contiguous *slices* and
partitions by account and slice. Other accounts have a single slice. Results stay exact across
slice boundaries as follows:

- Bounded row frames: slices overlap, each holding copies of the adjacent slices' boundary rows.
- Per-account totals: totals for hot keys are computed with map-side aggregation and broadcast.
- Running totals: each slice is offset by the total of the preceding slices.

Boundaries are chosen from a small sample and affect only task balance, not the results. Each
broadcast table has at most one row per slice, so its size is bounded by `MAX_SLICES`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattsleuth.operators.skew import (
    MAX_SLICES,
    PROBES_PER_SLICE,
    has_key,
    sample_deterministically,
    compute_slice_size,
)
from wattsleuth.sources import scratch


@dataclass(frozen=True)
class Running:
    """A cumulative aggregate with a function for merging two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def count_if(cls, condition: Column) -> "Running":
        indicator = when(condition, 1).otherwise(0)
        return cls(
            indicator, F.sum, lambda current, prior: current + coalesce(prior, lit(0))
        )

    @classmethod
    def sum(cls, value: Column) -> "Running":
        return cls(
            value,
            F.sum,
            lambda current, prior: coalesce(current + prior, current, prior),
        )

    @classmethod
    def min(cls, value: Column) -> "Running":
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> "Running":
        return cls(value, F.max, greatest)


@dataclass(frozen=True)
class Series:
    """Builder for skew-aware windows: create with `Series.of`, add columns, then call `rows`."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    reach: int
    # All rows with their `_slice`, plus replicated boundary rows flagged with `_is_copy`.
    sliced: DataFrame
    # Hot-key rows, neither replicated nor shuffled. None if no key was split.
    heavy: DataFrame | None
    added: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str], reach: int = 0
    ) -> "Series":
        """Slice `df` by `key` and `order` for frames of up to `reach` rows in either direction.

        `order` sorts ascending with nulls last. It must be unique within a key, mainly through its
        last column. `df` is scanned more than once, so materialize it if it is expensive.
        """
        key, order = tuple(key), tuple(order)
        # Rows with a null key belong to no series. Distribute them by hash to avoid skew.
        null_key_slice = when(~has_key(key), xxhash64(*order))
        bounds = _compute_slice_bounds(df, key, order, reach)
        if bounds is None:
            slice_cols = {
                "_slice": coalesce(null_key_slice, lit(0)),
                "_is_copy": lit(False),
            }
            return cls(key, order, reach, df.withColumns(slice_cols), None)

        zoned_df = _with_zone(df, key, order, bounds)
        first_slice, primary_slice, last_slice = (
            floor((col("_zone") + step) / 3) for step in range(3)
        )
        sliced_df = (
            zoned_df.withColumn("_slice", explode(sequence(first_slice, last_slice)))
            .withColumn("_is_copy", col("_slice") != primary_slice)
            .withColumn("_slice", coalesce(null_key_slice, "_slice"))
        )
        hot_rows_df = zoned_df.filter("_is_cut").withColumn("_slice", primary_slice)
        return cls(key, order, reach, sliced_df.drop("_zone", "_is_cut"), hot_rows_df)

    def frame(self, start: int, end: int) -> WindowSpec:
        """Return a window between row offsets `start` and `end` (negative means preceding)."""
        self._require_reach(max(-start, end))
        return self._window().rowsBetween(start, end)

    def neighbour(self, column: str, offset: int) -> Column:
        """Return the value of `column` at a row offset: lead if positive, lag if negative."""
        self._require_reach(abs(offset))
        return lead(column, offset).over(self._window())

    def with_columns(self, **columns: Column) -> "Series":
        """Add columns derived from the current row, a `frame` or a `neighbour`."""
        return replace(
            self, sliced=self.sliced.withColumns(columns), added=(*self.added, *columns)
        )

    def with_totals(self, **aggregates: Column) -> "Series":
        """Add per-key aggregates, which may reference input columns and previously added totals."""
        full_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        series = self.with_columns(
            **{name: agg.over(full_window) for name, agg in aggregates.items()}
        )
        if self.heavy is None or not aggregates:
            return series

        fields = struct(*(agg.alias(name) for name, agg in aggregates.items()))
        totals_df = self.heavy.groupBy(*self.key).agg(fields.alias("_totals"))
        totals_df = broadcast(
            scratch.materialize_local(totals_df, MAX_SLICES, "totals of heavy keys")
        )
        totals = col("_totals")
        merged_cols = {
            n: when(totals.isNull(), col(n)).otherwise(totals[n]) for n in aggregates
        }
        sliced_df = series.sliced.join(totals_df, list(self.key), "left").withColumns(
            merged_cols
        )
        hot_rows_df = self.heavy.join(totals_df, list(self.key)).select(
            "*", "_totals.*"
        )
        return replace(
            series, sliced=sliced_df.drop("_totals"), heavy=hot_rows_df.drop("_totals")
        )

    def with_running(self, **aggregates: Running) -> "Series":
        """Add cumulative aggregates of input columns or totals, including the current row."""
        cumulative_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        within_slice = {
            name: agg.aggregate(when(~col("_is_copy"), agg.value)).over(
                cumulative_window
            )
            for name, agg in aggregates.items()
        }
        series = self.with_columns(**within_slice)
        if self.heavy is None:
            return series

        slice_key = [*self.key, "_slice"]
        prior_slices = Window.partitionBy(*self.key).orderBy("_slice")
        prior_slices = prior_slices.rowsBetween(Window.unboundedPreceding, -1)
        fields = (
            agg.aggregate(col(n)).over(prior_slices).alias(n)
            for n, agg in aggregates.items()
        )
        offsets_df = (
            self.heavy.groupBy(*slice_key)
            .agg(*(agg.aggregate(agg.value).alias(n) for n, agg in aggregates.items()))
            .select(*slice_key, struct(*fields).alias("_start"))
        )
        offsets_df = broadcast(
            scratch.materialize_local(offsets_df, MAX_SLICES, "totals of slices")
        )
        merged_cols = {
            n: agg.combine(col(n), col("_start")[n]) for n, agg in aggregates.items()
        }
        sliced_df = series.sliced.join(offsets_df, slice_key, "left").withColumns(
            merged_cols
        )
        return replace(series, sliced=sliced_df.drop("_start"))

    def rows(self) -> DataFrame:
        """Return each input row once with the added columns, which are null for null keys."""
        has_valid_key = has_key(self.key)
        return (
            self.sliced.filter(~col("_is_copy"))
            .withColumns({name: when(has_valid_key, col(name)) for name in self.added})
            .drop("_slice", "_is_copy")
        )

    def _window(self) -> WindowSpec:
        """Return the base window spec, shared by all windows so that Spark sorts only once."""
        return Window.partitionBy(*self.key, "_slice").orderBy(
            *map(asc_nulls_last, self.order)
        )

    def _require_reach(self, num_rows: int) -> None:
        if num_rows > self.reach:
            raise ValueError(
                f"this series reaches {self.reach} rows to either side, not {num_rows}"
            )


def _position(key: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct sort key. Structs sort nulls first, so null flags are added to invert that."""
    fields = ((isnull(name).alias(f"_no_{name}"), col(name)) for name in order)
    return struct(*key, *(field for pair in fields for field in pair))


def _compute_slice_bounds(
    df: DataFrame, key: Sequence[str], order: Sequence[str], reach: int
) -> pa.Table | None:
    """Return three ascending bounds per split point of each key, or None if no key is split.

    The bounds are the overlap start, the split point and the overlap end. They are `reach` sampled
    rows apart, and therefore at least `reach` input rows apart.
    """
    row_count = df.count()
    slice_size = compute_slice_size(df.sparkSession, row_count)
    if row_count < 2 * slice_size:
        return None
    downsample_factor = max(1, slice_size // PROBES_PER_SLICE)
    samples_per_slice = max(slice_size // downsample_factor, 2 * reach)

    rank_window = Window.partitionBy(*key).orderBy("_position")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank, split_rank = col("_rank"), col("_cut")
    bounds_df = (
        sample_deterministically(
            df.filter(has_key(key)), [key[0], order[-1]], downsample_factor
        )
        .select(*key, _position(key, order).alias("_position"))
        .withColumns(
            {
                "_rank": row_number().over(rank_window),
                "_size": count("*").over(full_window),
            }
        )
        .withColumn("_cut", explode(array(rank + reach, rank, rank - reach)))
        .filter(
            (split_rank % samples_per_slice == 0)
            & split_rank.between(samples_per_slice, col("_size") - samples_per_slice)
        )
        .select(*key, "_position")
        .orderBy("_position")
    )
    bounds = scratch.fetch(bounds_df, 3 * MAX_SLICES, "bounds of slices")
    return bounds if bounds.num_rows else None


def _with_zone(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bounds: pa.Table
) -> DataFrame:
    """Add `_zone`, the number of bounds at or before each hot-key row, using binary search.

    Zone 3n is the interior of slice n. Zone 3n+1 is its end and zone 3n+2 the start of slice n+1;
    rows in these overlap zones are replicated to both slices. Rows of other keys are in zone 0.
    """
    spark, zone = df.sparkSession, col("_zone")
    hot_keys_df = spark.createDataFrame(bounds.select(key).group_by(key).aggregate([]))
    flags_df = broadcast(hot_keys_df.withColumn("_is_cut", lit(True)))
    zoned_df = df.join(flags_df, list(key), "left").withColumns(
        {"_zone": lit(0), "_position": when(col("_is_cut"), _position(key, order))}
    )
    # Each iteration resolves one bit of the zone. Only its candidate pivots are passed in, as a
    # scalar subquery, because a joined array could be copied for every row.
    for bit in reversed(range(bounds.num_rows.bit_length())):
        pivots = bounds["_position"][(1 << bit) - 1 :: 2 << bit].combine_chunks()
        pivots_table = pa.table(
            {"pivots": pa.ListArray.from_arrays([0, len(pivots)], pivots)}
        )
        at_or_after_pivot = get(
            spark.createDataFrame(pivots_table).scalar(), zone
        ) <= col("_position")
        zoned_df = zoned_df.withColumn(
            "_zone", 2 * zone + at_or_after_pivot.eqNullSafe(True).cast("int")
        )
    return zoned_df.drop("_position")
