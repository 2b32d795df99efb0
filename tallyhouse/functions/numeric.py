"""Ratios and percentages. A zero or null denominator returns null instead of raising an error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import column


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.nanvl(column(value), F.lit(None).cast("double"))


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``(value - base) / base``."""
    return nan_to_null(F.try_divide(column(value) - column(base), column(base)))


def int_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` for two integers, truncated: 709 of 1,000 is 70."""
    return _safe_int_divide(column(part).cast("bigint") * 100, column(total)).cast(
        "int"
    )


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    precision: int = 5,
    scale: int = 2,
) -> Column:
    """Return the ratio of two integers as a decimal, rounding half away from zero.

    Uses only integer arithmetic, because floating-point error can round exact ties such as 23/40 either way.
    """
    dividend = column(numerator).cast("bigint")
    divisor = column(denominator).cast("bigint")
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    unscaled = _safe_int_divide(
        dividend * (2 * 10**scale) + rounding_offset, divisor * 2
    )
    return (unscaled.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))
