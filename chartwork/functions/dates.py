"""Date keys, months, fiscal periods and ages. Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    format_string,
    greatest,
    hour,
    last_day,
    least,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    timestamp_add,
    trunc,
    unix_date,
    when,
    year,
)

# The range of years supported by date keys.
FIRST_YEAR = 2020
LAST_YEAR = 2035


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def yyyymmdd(col: Column | str) -> Column:
    """Convert a date or timestamp to a YYYYMMDD integer, without restricting the year."""
    return year(col).cast("bigint") * 10000 + month(col) * 100 + dayofmonth(col)


def date_key(col: Column | str) -> Column:
    """Convert a date or timestamp to a date key, or null outside the supported years."""
    return when(year(col).between(FIRST_YEAR, LAST_YEAR), yyyymmdd(col)).cast("int")


def date_from_key(key: str) -> Column:
    """Convert a date key column to a date, or null if it is invalid or outside the supported years."""
    month_offset = f"({key} div 10000 - {FIRST_YEAR}) * 12 + {key} div 100 % 100 - 1"
    date_expr = f"date_add(add_months(DATE '{FIRST_YEAR}-01-01', {month_offset}), {key} % 100 - 1)"
    in_range = f"{key} >= {FIRST_YEAR}0101 AND {key} <= {LAST_YEAR}1231"
    # An invalid month or day rolls over, so the resulting month no longer matches the key.
    return expr(
        f"if({in_range}, if(month({date_expr}) = {key} div 100 % 100, {date_expr}, NULL), NULL)"
    )


def month_index(col: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return year(col) * 12 + month(col) - 1


def month_label(index: Column) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(index / 12), pmod(index, 12) + 1)


def in_month(col_name: str, index: int) -> Column:
    """Check whether a timestamp is in month ``index``, using a range to allow predicate pushdown."""
    start = timestamp_ntz_literal(datetime(index // 12, index % 12 + 1, 1))
    return (F.col(col_name) >= start) & (
        F.col(col_name) < timestamp_add("MONTH", lit(1), start)
    )


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given index."""
    return last_day(make_date(floor(index / 12), pmod(index, 12) + 1, lit(1)))


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, the result stays ``timestamp_ntz``."""
    return timestamp_add(
        "HOUR", hour(col_name), F.col(col_name).cast("date").cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def sunday_week_of_year(day: Column) -> Column:
    """Return the week of the year, where weeks start on Sunday and week 1 contains 1 January."""
    first_week_offset = dayofweek(trunc(day, "year")) - 1
    return floor((dayofyear(day) - 1 + first_week_offset) / 7) + 1


def fiscal_period(day: Column, start_month: int) -> tuple[Column, Column]:
    """Return the fiscal year, named for the year in which it ends, and the fiscal quarter."""
    if not 1 <= start_month <= 12:
        raise ValueError(
            f"A fiscal year must start in month 1 to 12, not {start_month}"
        )
    shifted = add_months(day, (13 - start_month) % 12)
    return year(shifted), quarter(shifted)


def working_days_after(start: Column, end: Column) -> Column:
    """Count weekdays from ``start`` (exclusive) to ``end`` (inclusive); 0 unless ``end`` is later."""

    def cumulative_working_days(day: Column) -> Column:
        days_since_epoch_monday = unix_date(day) + 3
        return floor(days_since_epoch_monday / 7) * 5 + least(
            pmod(days_since_epoch_monday, 7) + 1, lit(5)
        )

    return greatest(
        cumulative_working_days(end) - cumulative_working_days(start), lit(0)
    )


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return age in whole years, or null before birth. Leap-day birthdays fall on 1 March in non-leap years."""
    yyyymmdd_diff = yyyymmdd(as_of) - yyyymmdd(birth_date)
    return when(yyyymmdd_diff >= 0, floor(yyyymmdd_diff / 10000))
