"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.sources.scratch import materialize


def pack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(*extra_cols, struct("*").alias("row"))


def unpack_row(df: DataFrame, new_fields: Column) -> DataFrame:
    """Undo :func:`pack_row` and add the fields of the ``new_fields`` struct, replacing same-named columns."""
    # Exploding a single-element array keeps downstream filters from re-evaluating the expression.
    packed_df = df.select("row", explode(array(new_fields)).alias("added"))
    replaced_cols = {name.lower() for name in packed_df.schema["added"].dataType.names}
    retained_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in retained_cols), "added.*"
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``. All rows with a null id are kept.

    The ids are checked first, so texts are shuffled only if there are duplicates.
    """
    if (
        drop_null_rows(documents, "doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return documents
    packed_df = pack_row(drop_null_rows(documents, "doc_id"), "doc_id")
    deduplicated = first_per_group(
        packed_df, ["doc_id"], [desc("row.text"), to_json("row")]
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of each amount per ``group_by`` group, or globally if that is empty.

    Range partitioning spreads a group of any size over many tasks. Each partition sums its own rows
    and adds the group's total from preceding partitions. Only the first group in a partition can have
    such an offset, so the broadcast table has at most one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*group_by).orderBy("_range").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy("_range", *group_by).orderBy(*order_by).rowsBetween(*frame)
    )
    offset_cols = [
        F.sum(F.sum(amount)).over(preceding_ranges).alias(name)
        for name, amount in amounts.items()
    ]
    join_key = struct("_range", *group_by)
    offsets = (
        partitioned.groupBy("_range", *group_by)
        .agg(
            struct(*offset_cols).alias("_carry"),
            count("*").over(preceding_ranges).alias("_earlier"),
        )
        .filter("_earlier > 0")
        .select(join_key.alias("_into"), "_carry")
    )
    prefix_sums = [
        (
            zeroifnull(col("_carry")[name])
            + zeroifnull(F.sum(amount).over(preceding_rows))
        ).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned.join(
        broadcast(offsets), join_key == col("_into"), "left"
    ).select(*df.columns, *prefix_sums)
