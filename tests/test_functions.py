"""Tests that compare column expressions with plain Python results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from chartwork.functions import dates, values
from tests.support import create_df


def evaluate(spark, ddl, rows, expression):
    return [row[0] for row in create_df(spark, ddl, rows).select(expression).collect()]


def test_date_from_key_accepts_only_valid_dates_in_calendar_range(spark):
    def parse_date_key(key):
        try:
            day = date(key // 10000, key // 100 % 100, key % 100)
        except ValueError:
            return None
        return day if 2020 <= day.year <= 2035 else None

    years = (2019, 2020, 2023, 2024, 2035, 2036)
    keys = [year * 10000 + month_day for year in years for month_day in range(10000)]
    keys += [0, -20240101, 2**31 - 1, -(2**31)]
    actual = evaluate(
        spark, "key int", [(key,) for key in keys], dates.date_from_key("key")
    )
    assert actual == [parse_date_key(key) for key in keys]


def test_working_days_after_matches_brute_force_count(spark):
    days = [date(1969, 12, 22) + timedelta(n) for n in range(20)]
    pairs = [(start, end) for start in days for end in days]
    expression = dates.working_days_after(col("start"), col("end"))
    assert evaluate(spark, "start date, end date", pairs, expression) == [
        sum(start < day <= end and day.weekday() < 5 for day in days)
        for start, end in pairs
    ]


@pytest.mark.parametrize(
    ("start_month", "day", "period"),
    [
        (7, date(2024, 6, 30), (2024, 4)),
        (7, date(2024, 7, 1), (2025, 1)),
        (1, date(2024, 12, 31), (2024, 4)),
        (2, date(2024, 1, 31), (2024, 4)),
        (12, date(2024, 12, 1), (2025, 1)),
    ],
)
def test_fiscal_period_uses_ending_calendar_year(spark, start_month, day, period):
    assert (
        spark.range(1).select(*dates.fiscal_period(lit(day), start_month)).first()
        == period
    )


def test_age_increments_on_march_first_for_leap_day_birthday(spark):
    birth_date = date(2004, 2, 29)
    timestamps = [
        datetime(2014, 2, 28, 23),
        datetime(2014, 3, 1),
        datetime(2004, 2, 28),
        None,
    ]
    rows = [(birth_date, timestamp) for timestamp in timestamps]
    ages = evaluate(
        spark, "born date, at timestamp_ntz", rows, dates.age_in_years("born", "at")
    )
    assert ages == [9, 10, None, None]


def test_parse_plain_number_accepts_only_plain_decimals(spark):
    # Synthetic readings, most of them intentionally malformed.
    valid = ["0", "007", "37.2", "999999999.999999"]
    invalid = [
        "",
        " 7",
        "7\n",
        "37,2",
        "-1",
        "1e2",
        "NaN",
        "７",
        ".5",
        "5.",
        "1234567890",
        "1.1234567",
    ]
    rows = [(text,) for text in (*valid, *invalid, None)]
    actual = evaluate(spark, "value string", rows, values.parse_plain_number("value"))
    assert actual == [Decimal(text) for text in valid] + [None] * (len(invalid) + 1)


def test_parse_daily_dose_mg(spark):
    # Synthetic dosages.
    expected_doses = {
        "20mg twice daily": 40,
        "  0.125 MG Once DAILY ": Decimal("0.125"),
        "20  mg once daily": None,
        "20mg as needed": None,
        "\t20mg once daily": None,
        "20mg twıce daily": None,
    }
    rows = [(text,) for text in expected_doses]
    actual = evaluate(
        spark, "dosage string", rows, values.parse_daily_dose_mg("dosage")
    )
    assert actual == list(expected_doses.values())


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    rows = [(9, 4), (-9, 4), (249_999_999_999, 10**12), (1, 0), (None, 1)]
    ratio = values.rounded_ratio(col("a"), col("b"), "decimal(10,1)")
    actual = evaluate(spark, "a bigint, b bigint", rows, ratio)
    assert actual == [Decimal("2.3"), Decimal("-2.3"), Decimal("0.2"), None, None]
