"""Small column expressions used across operators.

All of them compile to built-in Catalyst expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smallest positive float64 step above 1 (numpy's float64 eps); the floor of
# percentage-error denominators, so a zero actual gives a huge error instead of NULL.
FLOAT64_EPS = 2.220446049250313e-16


def month_text(col: Column | str) -> Column:
    """Calendar month of a date as 'YYYY-MM' text."""
    return F.date_format(col, "yyyy-MM")


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as DOUBLE; NULL instead of an error when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Banker's rounding, as Python and NumPy round."""
    return F.bround(col, digits)


def round_half_up(col: Column, digits: int = 0) -> Column:
    """SQL rounding: halves away from zero."""
    return F.round(col, digits)


def abs_pct_error(actual: Column, predicted: Column) -> Column:
    """|actual - predicted| / max(|actual|, eps): one term of a mean absolute percentage error."""
    return F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(FLOAT64_EPS))


# Money is summed as DECIMAL(38, 8): the total is then exact, so it does not depend on the
# order in which partitions are combined, and it is converted to DOUBLE once at the end.
MONEY_DECIMAL = "decimal(18,8)"


def exact_money_sum(quantity: Column, price: Column) -> Column:
    """Sum of quantity x price computed exactly in decimals, returned as DOUBLE."""
    line = quantity.cast("decimal(18,0)") * price.cast(MONEY_DECIMAL)
    return F.sum(line).cast("double")


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail before any job runs when a required column is missing, naming it."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
