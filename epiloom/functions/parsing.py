"""Parse strings into numbers and dates. Missing values are always represented as null.

The expressions are built from SQL strings because they are applied to dozens of columns at a time,
where composing them through the Column API takes longer than running a small query.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

# A plain cast is too permissive: it also accepts "NaN", "1d", "0x1p3", tabs and "2021-3".
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_PATTERN = r"^[0-9]{4}-(?:0[1-9]|1[0-2])-"
_RUN_DATE_PATTERN = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots, spaces and slashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null_sql(number_sql: str) -> str:
    """Return SQL that replaces NaN and infinite doubles with null."""
    # x % inf is x for a finite x and NaN otherwise, and evaluates x only once.
    return f"nanvl(({number_sql}) % double('inf'), NULL)"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    return finite_or_null_sql(
        f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN CAST({text} AS double) END"
    )


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a string as a strict yyyy-MM-dd calendar date, or null if invalid."""
    return (
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def parse_finite_number(name: str) -> Column:
    """Parse a string column as a finite double, allowing surrounding spaces and scientific notation."""
    return expr(parse_number_sql(quoted(name)))


def parse_iso_date(name: str) -> Column:
    """Parse a string column as a strict yyyy-MM-dd calendar date, or null if invalid."""
    return expr(parse_date_sql(quoted(name)))


def parse_entry_date() -> Column:
    """Parse the 'date' value of the ``entry`` map column as a date, or null if invalid."""
    return expr(parse_date_sql("entry['date']"))


def parse_long(name: str) -> Column:
    """Parse a string column as a long, truncating any fraction; null if invalid or on 64-bit overflow."""
    number = parse_finite_number(name)
    exact_long = when(number.isNotNull(), col(quoted(name)).try_cast("long"))
    return coalesce(exact_long, when(F.abs(number) < 2.0**63, number.cast("long")))


def extract_year_month(name: str) -> Column:
    """Extract yyyy-MM from a date, timestamp or date string, falling back to 'undated'."""
    text = f"CAST({quoted(name)} AS string)"
    return expr(
        f"CASE WHEN {text} RLIKE r'{_MONTH_PATTERN}' THEN left({text}, 7) ELSE 'undated' END"
    )


def parse_run_date(text: str) -> date:
    """Parse a user-supplied run date in year-month-day format, with optional leading zeros."""
    match = _RUN_DATE_PATTERN.fullmatch(text)
    if not match:
        raise ValueError(f"{text!r} is not a date of the form year-month-day")
    return date(*map(int, match.groups()))
