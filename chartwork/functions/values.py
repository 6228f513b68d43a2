"""Numeric parsing of clinical text, exact ratios, and value comparison helpers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    try_divide,
    when,
)

# Anchor with \z rather than $, which would accept a trailing newline.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]{1,6})?\z"
_DAILY_DOSAGE_PATTERN = (
    r"(?i)\A *([0-9]{1,6}(?:\.[0-9]{1,3})?) ?mg (?:once|twice) daily *\z"
)


def is_plain_number(col_name: str) -> Column:
    """Check whether the whole string is a number with up to nine integer digits and six decimal places.

    Values with signs, spaces, commas or exponents are treated as non-numeric to avoid misparsing them.
    """
    return F.col(col_name).rlike(_PLAIN_NUMBER_PATTERN)


def parse_plain_number(col_name: str) -> Column:
    """Parse a string as an exact decimal, or return null if it is not a plain number."""
    return when(is_plain_number(col_name), F.col(col_name).try_cast("decimal(15,6)"))


def parse_daily_dose_mg(dosage_col: str) -> Column:
    """The daily dose that text such as ``20mg twice daily`` states; null for any other wording."""
    amount = regexp_extract(dosage_col, _DAILY_DOSAGE_PATTERN, 1).try_cast(
        "decimal(9,3)"
    )
    return amount * when(lower(dosage_col).contains("twice"), 2).otherwise(1)


def exact_mean(col: Column | str) -> Column:
    """Compute the mean of a decimal column, independent of row order and partitioning."""
    return try_divide(F.sum(col).cast("double"), count(col))


def rounded_ratio(numerator: Column, denominator: Column, decimal_type: str) -> Column:
    """Divide two integers, rounding half away from zero; null if the denominator is 0.

    Spark's ``avg`` and floating-point division both lose the precision needed to round near-ties.
    """
    return try_divide(numerator.cast("decimal(20,0)"), denominator).cast(decimal_type)


def normalize_text(col_name: str) -> Column:
    """Trim and lowercase text for matching, returning null if the result is empty."""
    return nullif(lower(trim(col_name)), lit(""))


def explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per true condition, containing that condition's name."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    matched_names = array_except(names, array(lit(None)))
    return explode(when(reduce(or_, conditions.values()), matched_names))
