"""Parse numbers and dates from raw strings.

Invalid input returns null regardless of ANSI mode. The patterns are stricter than Spark's casts,
which also accept '12d' or 'NaN' as a number and '2019' as a date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, regexp_extract, when, zeroifnull

from creaseline.functions.laws import BALLS_PER_OVER

# Placeholders that the sources use for missing values.
PLACEHOLDERS = ("", "NA")

_NUMBER = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_PLAIN_DECIMAL = r"\A *(\d{1,9})(?:\.(\d)\d*)? *\z"
_ISO_DATE = r"(?s)\A *((?!0000)\d{4}-\d{2}-\d{2})(?:[ T].*)?\z"
_DAY_FIRST_DATE = r"\A *(\d{1,2})/(\d{1,2})/((?!0000)\d{4}) *\z"


def _as_string(name: str) -> Column:
    return col(name).cast("string")


def is_present(name: str) -> Column:
    """Return whether a string column is neither null nor a missing-value placeholder."""
    return col(name).isNotNull() & ~col(name).isin(*PLACEHOLDERS)


def number(name: str) -> Column:
    """Parse the column as a finite double."""
    value = when(_as_string(name).rlike(_NUMBER), _as_string(name).try_cast("double"))
    return when(F.abs(value) < math.inf, value)


def whole_number(name: str) -> Column:
    """Parse the column as an int, truncating any fraction, e.g. '163.0' becomes 163."""
    return number(name).try_cast("int")


def iso_date(name: str) -> Column:
    """Parse the column as a yyyy-MM-dd date, ignoring any time component."""
    return regexp_extract(_as_string(name), _ISO_DATE, 1).try_cast("date")


def day_first_date(name: str) -> Column:
    """Parse the column as a day/month/year date."""
    parts = [
        regexp_extract(_as_string(name), _DAY_FIRST_DATE, group) for group in (3, 2, 1)
    ]
    return concat_ws("-", *parts).try_cast("date")


def plain_count(name: str) -> Column:
    """Parse the integer part (up to nine digits) of an unsigned decimal as a long."""
    return regexp_extract(_as_string(name), _PLAIN_DECIMAL, 1).try_cast("long")


def overs_as_balls(name: str) -> Column:
    """Convert overs in scorecard notation to a ball count, e.g. '9.2' becomes 56."""
    partial_over_balls = regexp_extract(_as_string(name), _PLAIN_DECIMAL, 2).try_cast(
        "long"
    )
    return plain_count(name) * BALLS_PER_OVER + zeroifnull(partial_over_balls)
