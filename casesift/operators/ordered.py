"""Skew-resistant window functions for groups of any size.

A standard window sends each group to a single task. Here the table is range-partitioned, sorted and split
into slices of bounded size. Windows run within each slice, and a second window over one summary row per slice
carries the result across slices. Slice boundaries affect only load balance, never the result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casesift.sources.scratch import materialize

POSITION_COLUMN = "_position"
SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"

# A slice has at most 2 ** SLICE_BITS rows.
SLICE_BITS = 18


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort by ``keys`` and ``order_by``, adding an increasing ``POSITION_COLUMN`` and its ``SLICE_COLUMN``.

    Partition boundaries are sampled and vary between evaluations, so evaluate the result only once or use
    ``materialize_sorted``.
    """
    sorted_df = df.orderBy(*keys, *order_by).withColumn(
        POSITION_COLUMN, F.monotonically_increasing_id()
    )
    return sorted_df.withColumn(SLICE_COLUMN, F.shiftright(POSITION_COLUMN, SLICE_BITS))


def materialize_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize ``sort_into_slices`` so that its slice boundaries are stable for ``with_window_columns``.

    ``order_by`` should leave no ties within a group.
    """
    return materialize(sort_into_slices(df, keys, order_by))


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed into a per-slice computation and a carry-over between slices."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _build_cumulative(
    aggregate: Callable, combine: Callable, column: Column | str, direction: Callable
) -> SlicedWindowFunction:
    def build_frame(window: WindowSpec, order_column: str, end: int) -> WindowSpec:
        return window.orderBy(direction(order_column)).rowsBetween(
            Window.unboundedPreceding, end
        )

    return SlicedWindowFunction(
        within=lambda window: aggregate(column).over(
            build_frame(window, POSITION_COLUMN, Window.currentRow)
        ),
        summary=aggregate(column),
        across=lambda summary, window: aggregate(summary).over(
            build_frame(window, SLICE_COLUMN, -1)
        ),
        combine=combine,
    )


def cumulative_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the running sum from the group's first row to the current row."""
    return _build_cumulative(
        F.sum, lambda local, carry: local + F.coalesce(carry, F.lit(0)), column, F.asc
    )


def row_number() -> SlicedWindowFunction:
    return cumulative_sum(F.lit(1))


def cumulative_max(column: Column | str) -> SlicedWindowFunction:
    return _build_cumulative(F.max, F.greatest, column, F.asc)


def reverse_cumulative_min(column: Column | str) -> SlicedWindowFunction:
    """Return the minimum from the current row to the group's last row."""
    return _build_cumulative(F.min, F.least, column, F.desc)


def group_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the sum over the whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.lit(None),
        summary=F.sum(column),
        across=lambda summary, window: F.sum(summary).over(window),
        combine=F.coalesce,
    )


def next_value(column: Column | str) -> SlicedWindowFunction:
    """Return the value in the group's next row, or null for the last row. ``column`` must not contain nulls."""
    return SlicedWindowFunction(
        within=lambda window: F.lead(column).over(window.orderBy(POSITION_COLUMN)),
        summary=F.min_by(column, POSITION_COLUMN),
        across=lambda summary, window: F.lead(summary).over(
            window.orderBy(SLICE_COLUMN)
        ),
        combine=F.coalesce,
    )


def with_window_columns(
    sorted_df: DataFrame, keys: Sequence[str], **columns: SlicedWindowFunction
) -> DataFrame:
    """Add window columns to the result of ``materialize_sorted``. Calls can be chained, with filters between them."""
    # Packing the keys into a struct makes the join null-safe and lets it share a shuffle with the window.
    keyed_df = sorted_df.withColumn(
        _GROUP_COLUMN, F.struct(*keys) if keys else F.lit(0)
    )
    summaries = keyed_df.groupBy(SLICE_COLUMN, _GROUP_COLUMN).agg(
        *[func.summary.alias(name) for name, func in columns.items()]
    )
    group_window = Window.partitionBy(_GROUP_COLUMN)
    slice_window = Window.partitionBy(SLICE_COLUMN, _GROUP_COLUMN)
    carry_df = summaries.select(
        SLICE_COLUMN,
        _GROUP_COLUMN,
        *[
            func.across(F.col(name), group_window).alias(f"_carry_{name}")
            for name, func in columns.items()
        ],
    )
    return (
        keyed_df.withColumns(
            {name: func.within(slice_window) for name, func in columns.items()}
        )
        .join(carry_df, [SLICE_COLUMN, _GROUP_COLUMN])
        .withColumns(
            {
                name: func.combine(F.col(name), F.col(f"_carry_{name}"))
                for name, func in columns.items()
            }
        )
        .drop(_GROUP_COLUMN, *[f"_carry_{name}" for name in columns])
    )
