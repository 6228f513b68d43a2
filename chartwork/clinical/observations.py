"""Analytics for observations, the largest table, which can be heavily skewed by one catch-all patient."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from chartwork.functions.dates import month_index, month_label
from chartwork.functions.values import is_plain_number, parse_plain_number
from chartwork.operators.groups import (
    drop_null_rows,
    select_distinct_records,
    top_n_per_group,
)
from chartwork.operators.joins import lookup_join
from chartwork.operators.ordered import (
    add_running_aggregates,
    sum_preceding,
    add_trailing_aggregates,
)
from chartwork.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def numeric_readings(observation: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated numeric observations with non-null ``columns`` and the parsed ``reading``."""
    numeric_df = drop_null_rows(observation, *columns).filter(is_plain_number("value"))
    return select_distinct_records(
        numeric_df, *columns, parse_plain_number("value").alias("reading")
    )


def latest_observations(observation: DataFrame) -> DataFrame:
    """Return the latest reading, previous reading and reading count per patient and observation type."""
    group_cols = ["patient_id", "type"]
    valid_df = drop_null_rows(observation, *group_cols, "recorded_at")
    readings = select_distinct_records(
        valid_df, *group_cols, "value", "unit", "recorded_at"
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    latest_df = (
        top_n_per_group(readings, group_cols, [desc("recorded_at"), "id"], 2)
        .groupBy(group_cols)
        .agg(
            *(
                get_value_at_rank(1, col_name).alias(col_name)
                for col_name in ("value", "unit", "recorded_at")
            ),
            get_value_at_rank(2, "value").alias("previous_value"),
            get_value_at_rank(2, "recorded_at").alias("previous_at"),
        )
    )
    counts = readings.groupBy(group_cols).agg(F.count("*").alias("reading_count"))
    return latest_df.join(counts, group_cols).withColumnRenamed(
        "type", "observation_type"
    )


def observation_value_stats(observation: DataFrame) -> DataFrame:
    """Compute exact monthly statistics of numeric values per observation type and unit.

    The median is computed from a histogram of the values, so no task has to hold a month's readings.
    """
    valid_df = drop_null_rows(observation, "type", "recorded_at")
    histogram = materialize(
        select_distinct_records(
            valid_df, "type", "unit", month_index("recorded_at").alias("month"), "value"
        )
        .groupBy("type", "unit", "month", parse_plain_number("value").alias("reading"))
        .count()
        .select(struct("type", "unit", "month").alias("series"), "reading", "count")
    )
    reading, count = col("reading"), col("count")
    stats = histogram.groupBy("series").agg(
        F.sum(when(reading.isNotNull(), count).otherwise(0)).alias("numeric_count"),
        F.sum(when(reading.isNull(), count).otherwise(0)).alias("other_count"),
        F.min(reading).cast("double").alias("min_value"),
        F.max(reading).cast("double").alias("max_value"),
        F.sum(reading * count).cast("double").alias("sum_value"),
    )
    cumulative_df = add_running_aggregates(
        drop_null_rows(histogram, "reading"),
        ["series"],
        ["reading"],
        below=sum_preceding(count),
    )
    medians = (
        lookup_join(cumulative_df, stats.select("series", "numeric_count"), "series")
        .filter("numeric_count BETWEEN 2 * below AND 2 * (below + count)")
        .groupBy("series")
        .agg(avg(reading).cast("double").alias("median_value"))
    )
    return stats.join(medians, "series", "left").select(
        col("series.type").alias("observation_type"),
        "series.unit",
        month_label(col("series.month")).alias("month"),
        "numeric_count",
        "other_count",
        "min_value",
        "max_value",
        try_divide("sum_value", "numeric_count").alias("mean_value"),
        "median_value",
    )


def observation_trend_alerts(
    observation: DataFrame, window_size: int = 5, tolerance: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return readings whose relative deviation from the trailing mean exceeds ``tolerance``.

    The mean covers the previous ``window_size`` readings for the same patient, type and unit. The
    comparison uses exact decimals, so rounding errors never flag a reading exactly at the threshold.
    """
    partition_cols = ["patient_id", "type", "unit"]
    readings = numeric_readings(observation, *partition_cols, "recorded_at")
    scaled_reading = (col("reading") * 1_000_000).cast("bigint")
    windowed_df = add_trailing_aggregates(
        readings.withColumn("millionths", scaled_reading).drop("reading"),
        partition_cols,
        ["recorded_at", "id"],
        window_size,
        available=F.count("*"),
        total=F.sum("millionths"),
    )
    window_sum = col("total")
    deviation = F.abs(col("millionths") * window_size - window_sum).cast(
        "decimal(20,0)"
    )
    exceeds_tolerance = (
        deviation * tolerance.denominator
        > window_sum.cast("decimal(20,0)") * tolerance.numerator
    )
    return windowed_df.filter(
        (col("available") == window_size) & exceeds_tolerance
    ).select(
        col("id").alias("observation_id"),
        "patient_id",
        col("type").alias("observation_type"),
        "recorded_at",
        (col("millionths") / 1_000_000).alias("reading"),
        (window_sum / (1_000_000 * window_size)).alias("baseline"),
    )


def approx_distinct_patients(observation: DataFrame) -> DataFrame:
    """Estimate distinct patient counts per observation type and period (month, year or ``all``).

    Only fixed-size HyperLogLog sketches are shuffled. Longer periods merge the monthly sketches.
    """
    sketch = hll_sketch_agg(xxhash64("patient_id"), _DISTINCT_SKETCH_BITS)
    month = month_label(col("month"))
    periods = array(month, substring_index(month, "-", 1), lit("all"))
    return (
        drop_null_rows(observation, "patient_id", "type", "recorded_at")
        .groupBy(
            col("type").alias("observation_type"),
            month_index("recorded_at").alias("month"),
        )
        .agg(sketch.alias("sketch"))
        .withColumn("period", explode(periods))
        .groupBy("observation_type", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"))
    )


def approx_observation_percentiles(observation: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of readings per observation type and unit."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        col("reading").cast("double"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        numeric_readings(observation, "type", "unit")
        .groupBy(col("type").alias("observation_type"), "unit")
        .agg(
            F.count("*").alias("reading_count"),
            *(
                estimates[index].alias(col_name)
                for index, col_name in enumerate(quantiles)
            ),
        )
    )
