"""Exact money arithmetic as Spark column expressions.

Money stays decimal from the scan to the last projection, where it is cast to
double once.  Sums of two-place decimals are exact, so only averages and
products need explicit rounding, and that rounding is half up (away from zero)
on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Margin as the decimal it prints as: a double cast to decimal goes through its
# shortest decimal text, so 0.41 becomes exactly 0.41.
MARGIN_TYPE = "decimal(14,8)"
# Total narrowed so that total * margin stays within 38 digits with no scale loss.
TOTAL_FOR_PRODUCT_TYPE = "decimal(23,2)"
# Two-place money read back from a double column (shortest text, then rounded).
CENTS_TYPE = "decimal(30,2)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit_price, exact (bigint x decimal(12,2) is decimal(33,2)); null if either is null."""
    return col_of(quantity) * col_of(unit_price)


def margin_decimal(margin: str | Column = "margin_pct") -> Column:
    """A margin as the exact decimal it prints as."""
    return col_of(margin).cast(MARGIN_TYPE)


def line_profit(total: Column, margin: str | Column = "margin_pct") -> Column:
    """round(total x margin, 2) half up, on the exact product; null when the margin is null."""
    return F.round(total.cast(TOTAL_FOR_PRODUCT_TYPE) * margin_decimal(margin), 2)


def cents(c: str | Column) -> Column:
    """A double that holds a two-place amount, back as the exact decimal it stands for."""
    return col_of(c).cast(CENTS_TYPE)


def as_double(c: str | Column) -> Column:
    """Final projection of an exact amount to double."""
    return col_of(c).cast("double")


def mean_half_up(total_sum: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean ``total_sum / count`` rounded half up to ``scale`` places, as a double.

    ``total_sum`` must be a decimal with at most ``scale`` places.  The rounding is
    done in integers, floor((2|q| + n) / 2n) with q the sum in units of 10^-scale,
    so it never rounds twice.  Null when count is 0 or the sum is null.
    """
    unit = 10**scale
    q = (total_sum.cast(f"decimal(30,{scale})") * F.lit(unit)).cast("decimal(34,0)")
    n = count.cast("decimal(20,0)")
    numerator = F.abs(q) * F.lit(2) + n
    denominator = n * F.lit(2)
    # Decimal division keeps only a few places and rounds up at the last one, which
    # can lift the floor by one just below an integer; the product check undoes that.
    approx = F.floor(numerator / denominator)
    rounded = F.when(approx * denominator > numerator, approx - F.lit(1)).otherwise(approx)
    signed = F.when(q < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, signed.cast("double") / F.lit(float(unit)))
