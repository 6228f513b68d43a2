"""The date dimension."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    greatest,
    least,
    lit,
    month,
    quarter,
)

from chartwork.functions.dates import (
    FIRST_YEAR,
    LAST_YEAR,
    fiscal_period,
    sunday_week_of_year,
    yyyymmdd,
)
from chartwork.model.tracker import DIM_DATE
from chartwork.operators.defaults import apply_defaults
from chartwork.sources.tables import conform_to_schema

FIRST_DAY = date(FIRST_YEAR, 1, 1)
LAST_DAY = date(LAST_YEAR, 12, 31)
# New Year's Day, May Day and Christmas Day, as (month, day) pairs.
HOLIDAYS = ((1, 1), (5, 1), (12, 25))
FISCAL_START_MONTH = 7


def build_calendar(
    spark: SparkSession,
    load_time: datetime,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    holidays: Collection[date | tuple[int, int]] = HOLIDAYS,
    fiscal_start_month: int | None = FISCAL_START_MONTH,
) -> DataFrame:
    """Build ``dim_date`` with one row per day from ``first`` to ``last``, inclusive.

    Each holiday is a date or an annually recurring (month, day) pair. If ``fiscal_start_month`` is None,
    the fiscal columns are null.
    """
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(first), col("id").cast("int")).alias("full_date")
    )
    day = col("full_date")
    date_key = yyyymmdd("full_date")
    one_off_holidays = [holiday for holiday in holidays if isinstance(holiday, date)]
    annual_holidays = [
        100 * holiday[0] + holiday[1]
        for holiday in holidays
        if holiday not in one_off_holidays
    ]
    columns = {
        "date_key": date_key,
        "day_of_week": dayofweek(day),
        "day_name": date_format(day, "EEEE"),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
        "week_of_year": sunday_week_of_year(day),
        "month_number": month(day),
        "month_name": date_format(day, "MMMM"),
        "quarter": quarter(day),
        "year": F.year(day),
        "is_weekend": dayofweek(day).isin(1, 7),
        "is_holiday": day.isin(one_off_holidays)
        | (date_key % 10000).isin(annual_holidays),
    }
    if fiscal_start_month is not None:
        columns["fiscal_year"], columns["fiscal_quarter"] = fiscal_period(
            day, fiscal_start_month
        )
    return conform_to_schema(
        apply_defaults(days.withColumns(columns), DIM_DATE, load_time), DIM_DATE
    )


def get_calendar_range(fact_status_change: DataFrame) -> tuple[date, date]:
    """Return the default date range, extended by whole years to cover every logged change."""
    year = F.year("changed_at")
    min_year, max_year = fact_status_change.agg(
        least(F.min(year), lit(FIRST_YEAR)), greatest(F.max(year), lit(LAST_YEAR))
    ).first()
    return date(min_year, 1, 1), date(max_year, 12, 31)
