"""Money and quantity arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(quantity: Column, percent: Column) -> Column:
    """``quantity * percent / 100`` on whole numbers, truncated toward zero
    per row (integer division, as SQL engines do on integer operands).
    NULL if either input is NULL."""
    product = quantity.cast("bigint") * percent.cast("bigint")
    return F.call_function("div", product, F.lit(100).cast("bigint"))


def percent_of_exact(value: Column, percent: Column) -> Column:
    """``value * percent / 100`` without rounding, as decimal(38,4)."""
    return (value * percent.cast("decimal(20,0)") / F.lit(100)).cast("decimal(38,4)")


def line_revenue(amount: Column, price: Column) -> Column:
    """Quantity times unit price, exact in decimal."""
    return amount.cast("decimal(20,0)") * price
