"""Tests that sliced windows match standard windows while distributing skewed groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    expr,
    last,
    lit,
    spark_partition_id,
    zeroifnull,
)

from chartwork.operators.ordered import (
    SLICE_ROWS_SETTING,
    last_non_null_preceding,
    add_running_aggregates,
    sum_preceding,
    add_trailing_aggregates,
)
from chartwork.session import session_settings
from tests.support import create_df, get_physical_plan, rows_of

ORDER_COLUMNS = ["time", "id"]


def build_preceding_window(start):
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS).rowsBetween(start, -1)


@pytest.fixture(scope="module")
def events(spark):
    """Create events with two hot keys (one null), mostly tied times and long runs of null `mark` values."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(50)}"]),
            rng.choice([7, 7, 7, None, rng.randrange(20)]),
            n,
            rng.choice([None, -2, 1, 5]),
            f"mark {n}" if rng.random() < 0.01 else None,
        )
        for n in range(3000)
    ]
    return create_df(
        spark, "key string, time int, id int, amount int, mark string", rows
    )


@pytest.fixture(params=["16", "200", "1000000000"])
def slice_rows(request, spark):
    with session_settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield


@pytest.mark.usefixtures("slice_rows")
def test_running_aggregates_match_standard_window(events):
    window = build_preceding_window(Window.unboundedPreceding)
    expected_df = events.select(
        "*", zeroifnull(F.sum("amount").over(window)), last("mark", True).over(window)
    )
    aggregates = {
        "total": sum_preceding(col("amount")),
        "seen": last_non_null_preceding(col("mark")),
    }
    assert rows_of(
        add_running_aggregates(events, ["key"], ORDER_COLUMNS, **aggregates)
    ) == rows_of(expected_df)


@pytest.mark.usefixtures("slice_rows")
@pytest.mark.parametrize("count", [1, 5, 40])
def test_trailing_aggregates_match_standard_window(events, count):
    window = build_preceding_window(-count)
    expected_df = events.select(
        "*", F.sum("amount").over(window), F.count("*").over(window)
    )
    result_df = add_trailing_aggregates(
        events, ["key"], ORDER_COLUMNS, count, total=F.sum("amount"), seen=F.count("*")
    )
    assert rows_of(result_df) == rows_of(expected_df)


def test_skewed_group_with_tied_timestamps_is_split_across_partitions(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id div 4) AS key", "0 AS time", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_running_aggregates(
            df, ["key"], ORDER_COLUMNS, earlier=sum_preceding(lit(1))
        )
        partition_stats = (
            numbered_df.withColumn("task", spark_partition_id())
            .filter("key = -1")
            .groupBy("task")
            .agg(
                F.count("*").alias("rows"),
                bool_and(expr("earlier * 3 = id")).alias("right"),
            )
            .collect()
        )
    assert all(stats.right for stats in partition_stats)
    assert sum(stats.rows for stats in partition_stats) == 300_000
    assert max(stats.rows for stats in partition_stats) < 150_000


def test_running_aggregates_handle_cluster_scale_slice_count(spark):
    df = spark.range(600_000).selectExpr("id div 10000000 AS key", "id AS time", "id")
    with session_settings(
        spark, {SLICE_ROWS_SETTING: "16", "spark.sql.shuffle.partitions": "10000"}
    ):
        numbered_df = add_running_aggregates(
            df, ["key"], ORDER_COLUMNS, earlier=sum_preceding(lit(1))
        )
    assert numbered_df.filter("earlier = id").count() == 600_000


def test_small_groups_use_single_window_and_no_join(events):
    plan = get_physical_plan(
        add_running_aggregates(
            events, ["key"], ORDER_COLUMNS, earlier=sum_preceding(lit(1))
        )
    )
    assert plan.count("Window ") == 1
    assert "Join" not in plan
