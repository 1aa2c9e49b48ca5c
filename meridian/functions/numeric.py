"""Numeric helpers: money sums, percentages, indicators and deterministic pseudo-random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money has two decimals.  Summing whole cents as 64-bit integers makes totals exact and independent
# of how rows are partitioned (a floating-point sum is neither), at the cost of a long addition per
# row instead of a BigDecimal one.
MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_cents(c) -> Column:
    """A two-decimal amount as a whole number of cents."""
    return F.rint(_col(c) * F.lit(100.0)).cast("long")


def money_cents_sum(c) -> Column:
    """Exact sum of an amount in cents (null when every value is null)."""
    return F.sum(money_cents(c))


def money_sum(c) -> Column:
    """Exact sum of a two-decimal amount, returned as the nearest double (null when every value is null)."""
    return money_cents_sum(c) / F.lit(100.0)


def percentage(num, den, scale: int | None = None) -> Column:
    """``100 * num / den``, null when the denominator is zero, optionally rounded half away from zero."""
    value = F.try_divide(_col(num) * F.lit(100.0), _col(den))
    return F.round(value, scale) if scale is not None else value


def indicator(c, value) -> Column:
    """1 when the column equals ``value``, else 0 (null too)."""
    return F.when(_col(c) == F.lit(value), 1).otherwise(0)


def unit_draw(seed: int, *keys) -> Column:
    """A number in [0, 1) that depends only on the seed and the key values.

    It plays the role of a random draw for splitting and sampling, but unlike ``rand`` it does not
    depend on partitioning or task retries, so a split is reproducible and survives lost executors.
    """
    h = F.xxhash64(F.lit(seed), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def convert(c, type_name: str) -> Column:
    """Cast that gives null instead of failing on text that does not parse."""
    return _col(c).try_cast(type_name)
