"""Arithmetic that handles zeros and nulls safely, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from epiloom.functions.parsing import finite_or_null_sql, quoted


def rounded_ratio(numerator: str, denominator: str, decimals: int = 5) -> Column:
    """Divide two columns and round half to even by scaling, applying ``rint`` and scaling back.

    Returns null if either operand is null or both are zero, and zero if the result would be infinite.
    ``round`` and ``bround`` use the decimal representation and would differ from numpy on ties.
    """
    numerator_sql = quoted(numerator)
    denominator_sql = quoted(denominator)
    scale = f"1E{decimals}"
    rounded_sql = finite_or_null_sql(
        f"rint(try_divide({numerator_sql}, {denominator_sql}) * {scale}) / {scale}"
    )
    is_defined_sql = f"{numerator_sql} IS NOT NULL AND {denominator_sql} IS NOT NULL AND ({numerator_sql} != 0 OR {denominator_sql} != 0)"
    return expr(f"CASE WHEN {is_defined_sql} THEN coalesce({rounded_sql} + 0D, 0D) END")


def sum_or_zero(name: str) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return coalesce(F.sum(name), lit(0.0))


def has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values.

    Comparing the variance to zero is unreliable, as merging partial aggregates adds floating-point error.
    """
    return F.min(name) < F.max(name)
