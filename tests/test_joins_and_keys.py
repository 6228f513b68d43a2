"""Tests for lookup joins, as-of joins and surrogate key assignment."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from chartwork.operators.groups import first_per_group
from chartwork.operators.joins import lookup_join, asof_join, join_effective_version
from chartwork.operators.keys import assign_keys, get_max_key
from chartwork.session import session_settings
from tests.support import create_df, get_physical_plan, rows_of

# Spark's default skew join settings, scaled down for small test data with broadcast joins disabled.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_between_aggregations(spark, how):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = (
        spark.range(2000).selectExpr("int(id % 900) AS key").groupBy("key").count()
    )
    with session_settings(spark, SMALL_CLUSTER_SETTINGS):
        result_df = (
            lookup_join(df, lookup_df, "key", how)
            .groupBy("key")
            .agg(F.max(struct("*")))
        )
        baseline_df = (
            df.join(lookup_df, "key", how).groupBy("key").agg(F.max(struct("*")))
        )
        assert rows_of(result_df) == rows_of(baseline_df)
        assert "skew=true" in get_physical_plan(result_df)
        assert "skew=true" not in get_physical_plan(baseline_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("keys", [["key"], ["kind", "key"]])
def test_lookup_join_distributes_null_keys_without_aqe(spark, how, keys):
    df = spark.range(6400).selectExpr(
        "id", "if(id % 2 = 0, NULL, id) AS key", "id DIV 6400 AS kind"
    )
    lookup_df = (
        df.filter("id < 100").select(*keys).distinct().withColumn("found", lit(True))
    )

    def max_nulls_per_partition(joined_df):
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
        return max(Counter(row.task for row in rows if row.key is None).values())

    with session_settings(
        spark, {**SMALL_CLUSTER_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        result_df = lookup_join(df, lookup_df, keys, how, nulls_by="id")
        baseline_df = df.join(lookup_df, keys, how)
        assert rows_of(result_df) == rows_of(baseline_df)
        assert max_nulls_per_partition(baseline_df) == 3200
        assert max_nulls_per_partition(result_df) < 200


def test_first_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    pre_shuffle_plan = get_physical_plan(
        first_per_group(df, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_join_effective_version_handles_overlaps_gaps_and_nulls(spark):
    versions_df = create_df(
        spark,
        "who string, effective_date date, expiry_date date, label string",
        [
            ("a", date(2025, 1, 2), date(2025, 1, 20), "long"),
            ("a", date(2025, 1, 5), date(2025, 1, 6), "nested"),
            ("a", date(2025, 1, 8), date(2025, 1, 7), "never in force"),
        ],
    )
    expected = {
        1: None,
        2: "long",
        5: "nested",
        6: "nested",
        8: "long",
        20: "long",
        21: None,
    }
    rows = [("a", date(2025, 1, day)) for day in expected] + [
        ("a", None),
        (None, date(2025, 1, 5)),
    ]
    result_df = join_effective_version(
        create_df(spark, "who string, day date", rows), versions_df, "who", col("day")
    )
    assert [row[2] for row in rows_of(result_df, "who day label")] == [
        *expected.values(),
        None,
        None,
    ]


def test_asof_join_matches_equal_timestamps_but_not_nulls(spark):
    events_df = create_df(
        spark, "key string, time int", [("a", 5), ("a", 9), (None, 1), ("a", None)]
    )
    rows = [
        (1, "a", 4),
        (2, "a", 5),
        (3, "a", 8),
        (4, "a", None),
        (5, None, 7),
        (6, "b", 7),
    ]
    df = create_df(spark, "id int, key string, time int", rows)
    result_df = asof_join(df, events_df, "key", "time", "id", "event")
    assert [time for _, time in rows_of(result_df, "id event.time")] == [
        None,
        5,
        5,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_keys_are_dense_ordered_and_independent_of_partitioning(spark, partitions):
    df = spark.range(5000).repartition(partitions)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        keyed_df = assign_keys(df, "key", ["id"], after=2**40)
    assert rows_of(keyed_df) == [(n, 2**40 + 1 + n) for n in range(5000)]
    assert "json" not in get_physical_plan(keyed_df).lower()


def test_assign_keys_preserves_existing_keys(spark):
    df = create_df(
        spark, "name string, key bigint", [("c", None), ("b", 7), ("a", None)]
    )
    keyed_df = assign_keys(df, "key", ["name"], after=get_max_key(df, "key"))
    assert rows_of(keyed_df) == [("a", 8), ("b", 7), ("c", 9)]
