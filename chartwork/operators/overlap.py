"""Find pairs of items that have several groups in common.

A self-join on group is quadratic in the size of the largest group, such as a catch-all patient
record linked to every practitioner. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006)
avoids that and stays exact: if two items share ``n`` groups, the smallest of those is not among the
``n - 1`` largest groups of either item. Each item's largest groups are therefore deferred: they are
skipped during candidate generation and only looked up afterwards to complete the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chartwork.operators.groups import drop_null_rows, top_n_per_group
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize

# The self-join splits each group into blocks of about this many members, each with its own join key.
_BLOCK_SIZE = 256


def find_overlapping_pairs(
    rows: DataFrame, item: str, group: str, min_overlap: int
) -> DataFrame:
    """Find the pairs of ``item`` values that share at least ``min_overlap`` values of ``group``.

    Returns ``item_a`` < ``item_b``, their ``shared`` group count, and each item's total group count as
    ``groups_a`` and ``groups_b``. Nulls and duplicate rows are ignored.
    """
    if min_overlap < 2:
        raise ValueError(
            "Pairs with a single group in common are all pairs of every group"
        )
    memberships = drop_null_rows(rows, item, group).select(
        col(item).alias("item"), col(group).alias("grp")
    )
    memberships = materialize(memberships.distinct())
    group_sizes = memberships.groupBy("grp").agg(count("*").alias("size"))
    with_group_size = lookup_join(
        memberships, group_sizes.filter("size > 1"), "grp", "inner"
    )
    largest_groups = top_n_per_group(
        with_group_size, ["item"], [desc("size"), "grp"], min_overlap - 1
    )
    items = materialize(
        largest_groups.groupBy("item")
        .agg(collect_list("grp").alias("deferred"))
        .join(memberships.groupBy("item").agg(count("*").alias("groups")), "item")
    )
    prefix_rows = lookup_join(with_group_size, items, "item", "inner").filter(
        "NOT array_contains(deferred, grp)"
    )
    pairs = _generate_candidate_pairs(prefix_rows)
    for side in "ab":
        renamed = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = lookup_join(pairs, renamed, f"item_{side}", "inner")
    return _add_deferred_groups(pairs, memberships).filter(col("shared") >= min_overlap)


def _generate_candidate_pairs(prefix_rows: DataFrame) -> DataFrame:
    """Return the pairs that share a group deferred for neither item, with the number of such groups."""
    num_blocks = ceil(col("size") / _BLOCK_SIZE)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    item_block = pmod(xxhash64("item"), num_blocks)
    left = prefix_rows.select(
        "grp", all_blocks.alias("block"), col("item").alias("item_a")
    )
    right = prefix_rows.select(
        "grp", item_block.alias("block"), col("item").alias("item_b")
    )
    return (
        left.join(right, ["grp", "block"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"))
    )


def _add_deferred_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Complete each pair's overlap count by adding the deferred groups that contain both items."""
    pair_columns = ["item_a", "item_b", "groups_a", "groups_b"]
    deferred_groups = pairs.withColumn(
        "grp", explode(array_union("deferred_a", "deferred_b"))
    )
    other_item = expr("if(array_contains(deferred_a, grp), item_b, item_a)")
    flagged = lookup_join(
        deferred_groups.select(*pair_columns, "met", "grp", other_item.alias("item")),
        memberships.withColumn("belongs", lit(True)),
        ["item", "grp"],
    )
    return flagged.groupBy(pair_columns).agg(
        (F.max("met") + count("belongs")).alias("shared")
    )
