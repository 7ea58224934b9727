"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

MONEY_TYPE = "decimal(10,2)"
MONEY_LIMIT = Decimal("99999999.99")
# Wider type for sums, which may overflow the stored column type.
WIDE_MONEY_TYPE = "decimal(38,2)"


def line_amount(
    quantity_col: str = "quantity", price_col: str = "item_price"
) -> Column:
    """Return quantity times unit price, or null if either is null."""
    return expr(f"{quantity_col} * {price_col}")


def money_sum(amount: Column) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount.cast(WIDE_MONEY_TYPE)))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0).cast(WIDE_MONEY_TYPE))


def is_in_money_range(amount: Column | str) -> Column:
    """Check whether the amount is within the range of ``MONEY_TYPE``."""
    return F.abs(amount) <= lit(MONEY_LIMIT)
