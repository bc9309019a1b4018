"""Unit price expressions and the rounding rule shared by all reports."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, rint, try_divide, when

# At or above this magnitude a double has no cent precision, and scaling it up could overflow.
_MAX_ROUNDABLE_AMOUNT = 1e15

# Adding and then subtracting this offset rounds an amount to a multiple of 1/1024.
_QUANTIZATION_OFFSET = 1.5 * 2.0**42


def unit_price() -> Column:
    """Return a claim's price per unit, or null if the quantity is 0 so that averages skip the claim."""
    return try_divide("price", "quantity")


def log_unit_price() -> Column:
    """Return the natural log of a positive unit price, computed as a difference of logs to avoid overflow."""
    return log("price") - log("quantity")


def is_priced() -> Column:
    """Return true if price and quantity are both positive. Only these claims reflect a drug's cost."""
    return (col("price") > 0) & (col("quantity") > 0)


def round_for_comparison(amount: Column) -> Column:
    """Round to 8 decimal places so that comparisons do not depend on summation order."""
    return when(
        F.abs(amount) < _MAX_ROUNDABLE_AMOUNT, rint(amount * 1e8) / 1e8
    ).otherwise(amount)


def to_cents(amount: Column) -> Column:
    """Round to 8 decimal places and then to 2, using half-even rounding.

    The first step makes 2.675 and 2.6749999999999997 round the same way. Adding zero normalizes -0.0 to 0.0.
    """
    rounded = rint(rint(amount * 1e8) / 1e6) / 100 + 0.0
    return when(F.abs(amount) < _MAX_ROUNDABLE_AMOUNT, rounded).otherwise(amount)


def money_sum(
    amount: Column | str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none.

    Floating-point error in a plain sum depends on row count and order, and can change the result by a cent.
    Each amount is split into a multiple of 1/1024, which sums exactly, and a remainder with negligible error.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    amount = amount if where is None else when(where, amount)
    quantized = (amount + _QUANTIZATION_OFFSET) - _QUANTIZATION_OFFSET
    sums = [
        F.sum(part) if over is None else F.sum(part).over(over)
        for part in (quantized, amount - quantized)
    ]
    return coalesce(sums[0] + sums[1], lit(0.0))
