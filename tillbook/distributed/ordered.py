"""Running aggregates over groups, or whole tables, that are too large for one task.

A window function processes each group in a single task. When a group is large, the rows are instead
range-partitioned into slices of roughly equal size. Each slice is windowed independently, and a
group that spans several slices gets a one-row carry-in per slice that aggregates the earlier ones.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.distributed.joins import SPLITS_PER_TASK, get_shuffle_partitions

# For narrow rows, slicing is not worth its overhead unless a group exceeds this size.
SMALL_GROUP_ROWS = 20_000

_MAX_SLICES = 2**14
_SAMPLED_ROWS_PER_SLICE = 20


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add running sum, running maximum and lag columns, ordered by ``order_by`` within each group.

    Args:
        rows: Input DataFrame. Scanned several times, so pass a stored or materialized table.
        group_by: Grouping columns; empty for a global ordering over the whole table.
        order_by: Sort columns, ascending with nulls first. Must be unique within a group.
        sums: Maps output column names to non-null expressions to compute running sums of.
        maxima: Maps output column names to expressions to compute running maxima of.
        previous: Maps output column names to expressions to lag by one row.
        outline: A stored projection of ``rows`` with only the columns referenced above.
            Used instead of ``rows`` to plan the slices, so that wide rows are scanned only once.
    """
    is_wide = outline is not None
    outline = rows if outline is None else outline
    sums, maxima, previous = sums or {}, maxima or {}, previous or {}
    row_count, max_group_size = _sizes(outline, group_by)
    skip_slicing = bool(group_by) and max_group_size <= SMALL_GROUP_ROWS and not is_wide
    partition_cols = [*group_by] if skip_slicing else [*group_by, "_slice"]
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_aggs = {
        **{name: F.sum(value).over(running_window) for name, value in sums.items()},
        **{name: F.max(value).over(running_window) for name, value in maxima.items()},
        **{name: F.lag(value).over(window) for name, value in previous.items()},
    }
    if skip_slicing:
        return rows.withColumns(local_aggs)

    order = [*group_by, *order_by]
    boundaries = _sample_range_boundaries(outline, order, row_count)
    sliced_df = _with_slice_id(rows, order, boundaries)
    outline = _with_slice_id(outline, order, boundaries)
    carry_in_df = _compute_slice_carry_in(
        outline, group_by, order_by, sums, maxima, previous
    )
    carry_in = F.col("_carried")
    is_first_row = F.row_number().over(window) == 1
    combined_aggs = {
        **{
            name: local_aggs[name] + F.coalesce(carry_in[name], F.lit(0))
            for name in sums
        },
        **{name: F.greatest(local_aggs[name], carry_in[name]) for name in maxima},
        **{
            name: F.when(is_first_row, carry_in[name]).otherwise(local_aggs[name])
            for name in previous
        },
    }
    # Safe to broadcast: a boundary splits at most one group, so slices outnumber carry-in rows.
    joined_df = sliced_df.join(
        F.broadcast(carry_in_df), F.struct(*partition_cols) == F.col("_piece"), "left"
    )
    return joined_df.withColumns(combined_aggs).drop("_slice", "_piece", "_carried")


def _sizes(rows: DataFrame, group_by: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and an upper bound on the size of the largest group."""
    groups = rows.groupBy(F.xxhash64(*group_by)) if group_by else rows.groupBy()
    return (
        groups.count()
        .selectExpr("coalesce(sum(count), 0)", "coalesce(max(count), 0)")
        .first()
    )


def _sample_range_boundaries(
    rows: DataFrame, order: list[str], row_count: int
) -> list[Column]:
    """Sample range boundaries on ``order``, returning one array per level of a binary search tree.

    The boundaries are literals in the plan, so slices are identical across scans and task retries.
    """
    depth = math.ceil(
        math.log2(min(SPLITS_PER_TASK * get_shuffle_partitions(rows), _MAX_SLICES))
    )
    sort_keys_df = rows.select(F.struct(*order).alias("position"))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE * 2**depth / max(row_count, 1))
    sorted_keys_json = F.transform(
        F.sort_array(F.collect_list("position")), lambda key: F.to_json(key)
    )
    sample = sort_keys_df.sample(fraction, seed=0).agg(sorted_keys_json).first()[0]
    if not sample:
        return []

    array_type = ArrayType(sort_keys_df.schema["position"].dataType)
    boundaries = []
    for num_slices in (2**level for level in range(1, depth + 1)):
        midpoints = ",".join(
            sample[len(sample) * i // num_slices] for i in range(1, num_slices, 2)
        )
        boundaries.append(F.from_json(F.lit(f"[{midpoints}]"), array_type))
    return boundaries


def _with_slice_id(
    rows: DataFrame, order: list[str], boundaries: list[Column]
) -> DataFrame:
    """Add a ``_slice`` id, non-decreasing in ``order``, by binary search over the boundaries."""
    sliced_df = rows.withColumn("_slice", F.lit(0))
    for midpoints in boundaries:
        in_upper_half = F.struct(*order) >= F.get(midpoints, "_slice")
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") * 2 + in_upper_half.cast("int")
        )
    return sliced_df


def _compute_slice_carry_in(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """For each slice after a group's first, return the group's aggregates over preceding slices."""
    slice_aggs_df = sliced_df.groupBy(*group_by, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
        *(
            F.max_by(value, F.struct(*order_by)).alias(name)
            for name, value in previous.items()
        ),
    )
    window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.max(name).over(preceding_window).alias(name) for name in maxima),
        *(F.lag(name).over(window).alias(name) for name in previous),
    )
    numbered_df = slice_aggs_df.select(
        F.struct(*group_by, "_slice").alias("_piece"),
        carry_in.alias("_carried"),
        F.row_number().over(window).alias("_nth"),
    )
    return numbered_df.filter("_nth > 1").drop("_nth")
