"""Merge changes into slowly changing dimensions (SCDs).

Both merges return the full updated dimension. Rows with no incoming change only go through an anti
join, and audit timestamps are updated only when a row's values change. New surrogate keys are greater
than both the existing keys and ``high_water_mark``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, date_sub, lag, lead, lit, struct, when

from chartwork.functions.dates import timestamp_ntz_literal
from chartwork.model.tracker import OPEN_ENDED
from chartwork.operators.keys import assign_keys, get_max_key


def merge_scd_type1(
    dimension_df: DataFrame,
    changes_df: DataFrame,
    surrogate_key: str,
    business_key: str,
    tracked_cols: Sequence[str],
    load_time: datetime,
    high_water_mark: int = 0,
) -> DataFrame:
    """Upsert by business key (SCD Type 1): overwrite tracked columns and insert rows for new keys.

    ``changes_df`` must have one row per business key.
    """
    source_df = changes_df.select(business_key, struct(*tracked_cols).alias("_values"))
    merged_df = source_df.join(dimension_df, business_key, "left")
    has_changed = col("_values") != struct(*tracked_cols)
    merged_df = _set_audit_timestamps(merged_df, surrogate_key, has_changed, load_time)
    merged_df = merged_df.withColumns(
        {name: col("_values")[name] for name in tracked_cols}
    )
    return _assign_keys_and_union_unchanged(
        dimension_df,
        merged_df,
        changes_df,
        surrogate_key,
        [business_key],
        high_water_mark,
    )


def merge_scd_type2(
    dimension_df: DataFrame,
    changes_df: DataFrame,
    surrogate_key: str,
    business_key: str,
    tracked_cols: Sequence[str],
    load_time: datetime,
    high_water_mark: int = 0,
) -> DataFrame:
    """Merge changes as effective-dated versions (SCD Type 2), rebuilding each changed entity's timeline.

    ``changes_df`` must have one row per business key and ``effective_date``, which may be backdated
    arbitrarily. A change on an existing version's effective date updates that version and keeps its
    surrogate key. Any other change inserts a new version, unless its values match the previous version.
    """
    version_keys = [business_key, "effective_date"]
    source_df = changes_df.select(*version_keys, struct(*tracked_cols).alias("_values"))
    merged_df = (
        dimension_df.join(source_df, business_key, "left_semi")
        .withColumn("_stored", struct(*tracked_cols, "expiry_date", "is_current"))
        .join(source_df, version_keys, "full")
        .withColumn("_values", coalesce("_values", struct(*tracked_cols)))
        .withColumns({name: col("_values")[name] for name in tracked_cols})
    )
    timeline_df = build_version_timeline(
        merged_df, business_key, tracked_cols, keep=col(surrogate_key).isNotNull()
    )
    has_changed = col("_stored") != struct(*tracked_cols, "expiry_date", "is_current")
    timeline_df = _set_audit_timestamps(
        timeline_df, surrogate_key, has_changed, load_time
    )
    return _assign_keys_and_union_unchanged(
        dimension_df,
        timeline_df,
        changes_df,
        surrogate_key,
        version_keys,
        high_water_mark,
    )


def version_window(business_key: str) -> WindowSpec:
    """Return a window over an entity's versions, oldest first. Partitions are bounded at one row per day."""
    return Window.partitionBy(business_key).orderBy("effective_date")


def build_version_timeline(
    versions_df: DataFrame,
    business_key: str,
    tracked_cols: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Drop consecutive duplicate versions, except those matching ``keep``, and set validity ranges.

    ``expiry_date`` is the day before the next version starts. The latest is open-ended and ``is_current``.
    """
    window = version_window(business_key)
    values = struct(*tracked_cols)
    should_keep = ~values.eqNullSafe(lag(values).over(window))
    if keep is not None:
        should_keep |= keep
    next_effective_date = lead("effective_date").over(window)
    return (
        versions_df.withColumn("_wanted", should_keep)
        .filter("_wanted")
        .drop("_wanted")
        .withColumns(
            {
                "expiry_date": coalesce(
                    date_sub(next_effective_date, 1), lit(OPEN_ENDED)
                ),
                "is_current": next_effective_date.isNull(),
            }
        )
    )


def _set_audit_timestamps(
    df: DataFrame, key_col: str, has_changed: Column, load_time: datetime
) -> DataFrame:
    load_ts = timestamp_ntz_literal(load_time)
    is_new = col(key_col).isNull()
    return df.withColumns(
        {
            "created_on": when(is_new, load_ts).otherwise(col("created_on")),
            "updated_on": when(is_new | has_changed, load_ts).otherwise(
                col("updated_on")
            ),
        }
    )


def _assign_keys_and_union_unchanged(
    dimension_df: DataFrame,
    merged_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    high_water_mark: int,
) -> DataFrame:
    """Assign keys to new rows by ``order_cols`` (business key first), then union the unchanged rows."""
    keyed_df = assign_keys(
        merged_df.select(dimension_df.columns),
        key_col,
        order_cols,
        max(high_water_mark, get_max_key(dimension_df, key_col)),
    )
    return keyed_df.unionByName(
        dimension_df.join(changes_df, order_cols[0], "left_anti")
    )
