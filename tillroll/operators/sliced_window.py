"""Exact window functions over groups that are too large for one task.

Spark sorts a whole window partition in one task, and adaptive query execution cannot split it.
Ranking the orders of a category, or scanning the timeline of a guest account, would process a large
share of the table on a single core. A :class:`SlicedWindow` instead

1. picks range boundaries from a sample to divide the large groups into slices of similar size,
2. evaluates the window function within each slice, and
3. corrects the result using aggregates from the group's other slices.

Boundaries and corrections need one entry per slice. There are at most about ``MAX_SLICES`` slices
regardless of data size, so both are broadcast. The sample only affects load balancing, never the
result. If no group is large, this reduces to a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions import as_column
from tillroll.operators.hashing import short_hash
from tillroll.session import shuffle_partitions
from tillroll.sources.scratch import materialize

SLICES_PER_SHUFFLE_PARTITION = 32
MAX_SLICES = 131_072
MIN_SLICE_ROWS = 4_000
SAMPLES_PER_SLICE = 8

_GROUP = "_group"
_KEY = "_sort_key"
_CUTS = "_cuts"
# Slice IDs are unique across all sliced groups. Rows in unsliced groups have a null slice ID.
_SLICE, _FIRST_SLICE = "_slice", "_first_slice"
_SPREAD = "_spread"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps for per-slice evaluation."""

    summary: Callable[[Column], Column]
    """Build the partial aggregate for one slice, given the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-in value from the partial aggregates and the cross-slice window."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute a row's final value from the carry-in value and the within-slice window."""


def lag(col: Column | str) -> WindowFunction:
    """Return the previous row's value, like ``F.lag``."""
    return _offset_function(as_column(col), F.max_by, "lag")


def lead(col: Column | str) -> WindowFunction:
    """Return the next row's value, like ``F.lead``."""
    return _offset_function(as_column(col), F.min_by, "lead")


def _offset_function(
    col: Column, boundary_agg: Callable, func_name: str
) -> WindowFunction:
    return WindowFunction(
        summary=lambda sort_key: boundary_agg(col, sort_key),
        carry=lambda boundary_value, w: F.call_function(func_name, boundary_value).over(
            w
        ),
        finish=lambda carry_in, w: F.call_function(
            func_name, col, F.lit(1), carry_in
        ).over(w),
    )


def running_total(col: Column | str) -> WindowFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return WindowFunction(
        summary=lambda _: F.sum(col),
        carry=lambda total, w: F.sum(total).over(_before(w)),
        finish=lambda carry_in, w: F.sum(col).over(_cumulative_window(w))
        + _zero_if_null(carry_in),
    )


def last_non_null(col: Column | str) -> WindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    col = as_column(col)
    return WindowFunction(
        summary=lambda sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        carry=lambda last_value, w: F.last(last_value, True).over(_before(w)),
        finish=lambda carry_in, w: F.coalesce(
            F.last(col, True).over(_cumulative_window(w)), carry_in
        ),
    )


def slicing_sample(df: DataFrame) -> DataFrame:
    """Sample a materialized table to pick slice boundaries; at most about a million rows."""
    num_slices = min(MAX_SLICES, shuffle_partitions(df) * SLICES_PER_SHUFFLE_PARTITION)
    rows_per_slice = max(MIN_SLICE_ROWS, df.count() / num_slices)
    return df.sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)


class SlicedWindow:
    """``PARTITION BY group_by ORDER BY order_by`` with large groups spread over many tasks.

    The order is ascending with nulls first (negate a number to sort descending) and must be unique
    within a group. A boundary is placed after every ``SAMPLES_PER_SLICE`` of a group's rows in
    ``sample``, which should come from :func:`slicing_sample`. Each use of the window shuffles the
    rows once.
    """

    def __init__(
        self,
        sample: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[Column | str],
    ) -> None:
        self._groups = list(group_by)
        self._order = [as_column(col) for col in order_by]
        self._key = F.struct(
            *(col.alias(f"by_{i}") for i, col in enumerate(self._order))
        )
        # A struct makes the join null-safe. Without group columns, all rows share one bucket.
        self._group = F.struct(*self._groups) if self._groups else F.hash(self._key) % 1
        self._cut_groups, self._search_depth = self._choose_cuts(sample)

    @classmethod
    def over(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> SlicedWindow:
        """Create a window with slice boundaries sampled from a materialized table."""
        return cls(slicing_sample(df), group_by, order_by)

    def with_columns(
        self,
        df: DataFrame,
        dim_df: DataFrame | None = None,
        /,
        **functions: WindowFunction,
    ) -> DataFrame:
        """Add one column per function. ``df`` is scanned twice and should be materialized.

        If given, ``dim_df`` is also left-joined and must have at most one row per group. Its rows
        are replicated to every slice of their group, which avoids a second shuffle of ``df``.
        """
        carry_cols = {name: f"_into_{name}" for name in functions}
        partial_aggs = (
            func.summary(self._key).alias(name) for name, func in functions.items()
        )
        carry_exprs = (
            func.carry(F.col(name), _cross_slice_window()).alias(carry_cols[name])
            for name, func in functions.items()
        )
        corrections = (
            self._sliced(df, how="inner")
            .groupBy(_FIRST_SLICE, _SLICE)
            .agg(*partial_aggs)
            .select(_SLICE, *carry_exprs)
        )
        partition_cols = [_SPREAD, *self._groups]
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        output_cols = {
            name: func.finish(F.col(carry_cols[name]), window)
            for name, func in functions.items()
        }
        result = self._sliced(df).join(F.broadcast(corrections), _SLICE, "left")
        result = result.withColumns(output_cols)
        if dim_df is not None:
            result = result.join(self._in_every_slice(dim_df), partition_cols, "left")
        return result.drop(_SPREAD, _SLICE, _FIRST_SLICE, *carry_cols.values())

    def with_ranks(
        self, df: DataFrame, rank: str, dense_rank: str, row_number: str
    ) -> DataFrame:
        """Add rank, dense rank and row number as ``bigint`` columns with the given names.

        Rows tie if they are equal in the first sort column, which must not be null. The remaining
        sort columns break ties for the row number and allow even a very large tie to be sliced.
        ``df`` is read twice, and the result is backed by a scratch table.

        Range partitioning sends adjacent slices to the same task. Rows with similar sort values
        tend to be similar in other columns too, so co-locating them improves compression.
        """
        unsliced_group = F.when(F.isnull(_SLICE), self._group)
        by_value = Window.partitionBy(_SPREAD, _GROUP).orderBy("_value")
        rank_cols = {
            "_rank": F.rank().over(by_value),
            "_dense": F.dense_rank().over(by_value),
        }
        local_row_num = F.row_number().over(
            by_value.orderBy("_value", *self._order[1:])
        )
        # Apply the window with the longer sort key first so the rank window can reuse its sort.
        local_ranks = materialize(
            self._sliced(df)
            .drop(_SLICE)
            .repartitionByRange(_SPREAD)
            .withColumn(_SLICE, F.when(F.isnotnull(_FIRST_SLICE), F.col(_SPREAD)))
            .withColumns({_GROUP: unsliced_group, "_value": self._order[0]})
            .withColumn("_number", local_row_num)
            .withColumns(rank_cols)
            .drop(_SPREAD, _GROUP),
            "zstd",
            delta_encoded=["_number", *rank_cols],
        )
        is_first_rank = F.col("_rank") == 1
        offset = F.when(is_first_rank, F.col("_rows_before_tie")).otherwise(
            F.col("_rows_before")
        )
        return local_ranks.join(
            F.broadcast(_rank_offsets(local_ranks)), _SLICE, "left"
        ).select(
            *df.columns,
            (_zero_if_null(offset) + F.col("_rank")).alias(rank),
            (_zero_if_null("_values_before") + F.col("_dense")).alias(dense_rank),
            (_zero_if_null("_rows_before") + F.col("_number")).alias(row_number),
        )

    def _choose_cuts(self, sample: DataFrame) -> tuple[DataFrame, int]:
        """Return the groups to slice with their boundaries, and the binary search depth.

        Boundaries are collected to the driver once, so all tasks and retries use the same slices.
        """
        sorted_keys = F.sort_array(F.collect_list(self._key))
        boundaries = F.filter(
            sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        groups = sample.groupBy(self._group.alias(_GROUP)).agg(boundaries.alias(_CUTS))
        large_groups = groups.filter(F.size(_CUTS) > 0).toArrow()
        boundary_counts = [len(bounds) for bounds in large_groups[_CUTS]]
        if sum(boundary_counts) > 2 * MAX_SLICES:
            raise ValueError("too many cut points to broadcast; use slicing_sample")
        depth = max(boundary_counts, default=0).bit_length()
        first_slices = pa.array(
            [index << depth for index in range(len(large_groups))], pa.int64()
        )
        boundary_table = large_groups.append_column(_FIRST_SLICE, first_slices)
        return sample.sparkSession.createDataFrame(boundary_table), depth

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        keyed = df.withColumn(_GROUP, self._group)
        return keyed.join(F.broadcast(self._cut_groups), _GROUP, how).drop(_GROUP)

    def _sliced(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Assign each row to a slice by binary search over its group's boundaries.

        The search is unrolled because separate steps support codegen, while a loop in a
        higher-order function does not.
        """
        offset = F.col("_passed")
        df = self._with_cuts(df, how).withColumns(
            {_KEY: self._key, "_passed": F.lit(0)}
        )
        for step in (2**bit for bit in reversed(range(self._search_depth))):
            is_above_boundary = F.get(_CUTS, offset + (step - 1)) < F.col(_KEY)
            df = df.withColumn(
                "_passed", offset + F.when(is_above_boundary, step).otherwise(0)
            )
        return self._placed(df, F.array(offset)).drop(_KEY, "_passed")

    def _in_every_slice(self, dim_df: DataFrame) -> DataFrame:
        """Replicate each dimension row to every slice of its group."""
        offsets = F.sequence(F.lit(0), F.array_size(_CUTS))
        replicated = self._placed(self._with_cuts(dim_df, "left"), offsets)
        return replicated.select(_SPREAD, *dim_df.columns)

    def _placed(self, df: DataFrame, offsets: Column) -> DataFrame:
        """Assign each row to the slices at the given offsets within its group.

        The explode is needed even for a single offset. Without it Spark inlines the binary search
        steps into the join key, and the expression doubles in size with each step.
        """
        slice_id = F.col(_FIRST_SLICE) + F.col("_offset")
        partition_key = F.coalesce(slice_id, short_hash(self._group))
        return (
            df.withColumn("_offset", F.explode_outer(offsets))
            .withColumns({_SLICE: slice_id, _SPREAD: partition_key})
            .drop(_CUTS, "_offset")
        )


def _rank_offsets(local_ranks: DataFrame) -> DataFrame:
    """Compute each slice's row number, rank and dense rank offsets within its group."""
    window = _cross_slice_window()
    slice_stats = (
        local_ranks.filter(F.isnotnull(_SLICE))
        .groupBy(_SLICE)
        .agg(
            F.max(_FIRST_SLICE).alias(_FIRST_SLICE),
            F.count("*").alias("rows"),
            F.max("_dense").alias("values"),
            F.max("_rank").alias("last_rank"),
            F.min("_value").alias("first"),
            F.max("_value").alias("last"),
        )
        .withColumns(
            {
                "_rows_before": _zero_if_null(F.sum("rows").over(_before(window))),
                "continues_tie": F.lag("last").over(window).eqNullSafe(F.col("first")),
            }
        )
    )
    rows_before = F.col("_rows_before")
    continues_tie = F.col("continues_tie")
    starts_last_tie = ~continues_tie | (F.col("values") > 1)
    rows_before_last_tie = F.when(starts_last_tie, rows_before + F.col("last_rank") - 1)
    num_new_values = F.col("values") - continues_tie.cast("int")
    return slice_stats.select(
        _SLICE,
        rows_before,
        F.when(continues_tie, F.max(rows_before_last_tie).over(_before(window)))
        .otherwise(rows_before)
        .alias("_rows_before_tie"),
        (
            F.sum(num_new_values).over(_cumulative_window(window)) - F.col("values")
        ).alias("_values_before"),
    )


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy(_FIRST_SLICE).orderBy(_SLICE)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _zero_if_null(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(0))
