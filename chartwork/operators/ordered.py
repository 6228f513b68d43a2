"""Skew-resistant window aggregates over the preceding rows of ordered groups.

A window function sends a whole group to one task, which stalls a job when one patient or one
occurrence holds a large share of the rows. These operators split such groups into consecutive
slices, run the window within each slice, and carry over the required state from earlier slices.

A lightweight first pass over the grouping and ordering columns detects large groups. If there are none,
each operator uses a single ordinary window. Ordering is always ascending with nulls first, and the
ordering columns must uniquely identify the rows within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartwork.operators.groups import top_n_per_group
from chartwork.session import get_shuffle_partitions
from chartwork.sources.scratch import cached

# Session setting: the approximate row count below which a group is never split.
SLICE_ROWS_SETTING = "chartwork.sliceRows"
_DEFAULT_SLICE_ROWS = 32_768
_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the ``item`` expression over all rows preceding the current row.

    ``fold`` is the window function form, and ``reduce`` the grouped form, which also takes each row's
    sort key. ``merge`` combines an earlier partial aggregate with a later one; either may be null.
    """

    item: Column
    fold: Callable[[Column], Column]
    reduce: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_preceding(amount: Column) -> RunningAggregate:
    """Build a running sum of an integer column over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        item=amount.cast("bigint"),
        fold=F.sum,
        reduce=lambda item, _: F.sum(item),
        merge=lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def last_non_null_preceding(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value in the preceding rows."""
    return RunningAggregate(
        item=value,
        fold=lambda item: last(item, ignorenulls=True),
        reduce=lambda item, sort_key: max_by(item, when(item.isNotNull(), sort_key)),
        merge=lambda earlier, later: coalesce(later, earlier),
    )


def add_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns, ordered by ``order_by`` within each group."""
    sliced = _slice_large_groups(rows, group_by, order_by)
    if sliced is None:
        source, window = rows, _preceding_rows_window(group_by, order_by)
        initial_values = dict.fromkeys(columns, lit(None))
    else:
        prefix_aggregates = broadcast(
            _aggregate_preceding_slices(sliced, group_by, order_by, columns)
        )
        source = sliced.join(
            prefix_aggregates, struct(*group_by, "_slice") == col("_into"), "left"
        )
        window = _preceding_rows_window([*group_by, "_slice"], order_by)
        initial_values = {name: col("_carry")[name] for name in columns}
    running_exprs = [
        c.merge(initial_values[n], c.fold(c.item).over(window)).alias(n)
        for n, c in columns.items()
    ]
    return source.select(*rows.columns, *running_exprs)


def add_trailing_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over up to ``window_size`` rows immediately preceding each row in its group."""
    sliced = _slice_large_groups(rows, group_by, order_by, shortest=window_size)
    if sliced is None:
        source = rows.withColumn("_lent", lit(False))
        partition_keys = group_by
    else:
        # Copy the last rows of each slice into the next one, only to fill its window frames.
        partition_keys = [*group_by, "_slice"]
        tails = top_n_per_group(
            sliced.filter("_is_cut"),
            partition_keys,
            [desc(c) for c in order_by],
            window_size,
        )
        overlap_rows = tails.drop("place").withColumns(
            {"_slice": col("_slice") + 1, "_lent": lit(True)}
        )
        source = sliced.withColumn("_lent", lit(False)).unionByName(overlap_rows)
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(-window_size, -1)
    )
    aggregated = source.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    return aggregated.filter("NOT _lent").select(*rows.columns, *aggregates)


def _preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_slices(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate the slices preceding each slice. Returns one row per slice, at most ``2 * _MAX_SLICES``."""
    partial_exprs = [
        c.reduce(c.item, struct(*order_by)).alias(name) for name, c in columns.items()
    ]
    slices = (
        sliced.filter("_is_cut")
        .groupBy(*group_by, "_slice")
        .agg(struct(*partial_exprs).alias("_own"))
    )
    window = _preceding_rows_window(group_by, ["_slice"])
    prefix_exprs = [
        c.fold(col("_own")[name]).over(window).alias(name)
        for name, c in columns.items()
    ]
    return slices.select(
        struct(*group_by, "_slice").alias("_into"),
        struct(*prefix_exprs).alias("_carry"),
    )


def _slice_large_groups(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], shortest: int = 1
) -> DataFrame | None:
    """Add each row's ``_slice`` index within its group, or return None if no group needs splitting.

    A slice between two boundaries has at least ``shortest`` rows.
    """
    boundary_info = _find_slice_boundaries(
        rows, group_by, order_by, spacing=max(shortest, _SAMPLES_PER_SLICE)
    )
    if boundary_info is None:
        return None
    boundaries, max_boundaries = boundary_info
    sliced = rows.join(
        broadcast(boundaries), struct(*group_by) == col("_group"), "left"
    )
    # Binary search for the number of boundaries at or before the row, using one projection per bit.
    sliced = sliced.withColumns({"_position": struct(*order_by), "_slice": lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        boundary_reached = get("_cuts", col("_slice") + (2**bit - 1)) <= col(
            "_position"
        )
        sliced = sliced.withColumn(
            "_slice", col("_slice") + when(boundary_reached, 2**bit).otherwise(0)
        )
    # A single-element explode stops the optimizer from inlining the search, which doubles in size per bit.
    slice_index = explode(array("_slice")).alias("_slice")
    return sliced.select(
        *rows.columns, slice_index, col("_cuts").isNotNull().alias("_is_cut")
    )


def _find_slice_boundaries(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], spacing: int
) -> tuple[DataFrame, int] | None:
    """Return boundaries that split each large ``_group`` evenly, and the maximum number in any group.

    Rows are sampled by hash, and every ``spacing``-th sample in a group becomes a boundary.
    Sampling only affects how work is distributed: any boundaries give the same result.
    """
    spark = rows.sparkSession
    sample_rate = min(
        1, spacing / int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))
    )
    max_samples = spacing * min(
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES
    )
    normalized_hash = xxhash64(*group_by, *order_by) / 2.0**64 + 0.5
    with cached(
        rows.select(*group_by, *order_by).filter(normalized_hash <= sample_rate)
    ) as samples:
        sample_counts = samples.groupBy(*group_by).agg(count("*").alias("_size"))
        total_samples, largest_group_samples = sample_counts.agg(
            F.sum("_size"), zeroifnull(F.max("_size"))
        ).first()
        if largest_group_samples < spacing:
            return None
        sort_keys = sort_array(collect_list(struct(*order_by)))
        boundaries = (
            samples.filter(normalized_hash <= sample_rate * max_samples / total_samples)
            .orderBy(normalized_hash)
            .limit(max_samples)
            .groupBy(struct(*group_by).alias("_group"))
            .agg(
                F.filter(sort_keys, lambda _, i: i % spacing == spacing - 1).alias(
                    "_cuts"
                )
            )
            .filter("size(_cuts) > 0")
        )
        # Collect the boundaries (at most _MAX_SLICES) so they stay the same across reuse and retries.
        collected = boundaries.toArrow()
    if not collected.num_rows:
        return None
    return spark.createDataFrame(collected, boundaries.schema), max(
        map(len, collected["_cuts"])
    )
