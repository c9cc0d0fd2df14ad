"""Integer operators used by record filters: comparisons, remainder, addition and rendering.

Spark's ``%`` keeps the sign of the dividend (``-3 % 2`` is ``-1``), which is the
remainder the filters use; ``pmod`` would not be. Addition is done at 64 bits so
``2147483647 + 1`` is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remainder_of_two(value: Column | str) -> Column:
    """Remainder of ``value / 2`` with the sign of ``value``; null stays null."""
    return _col(value) % 2


def is_odd(value: Column | str) -> Column:
    """True for odd values (negative ones included), false for even, null for null."""
    return remainder_of_two(value) != 0


def plus_one(value: Column | str) -> Column:
    """``value + 1`` computed at 64 bits."""
    return _col(value).cast("bigint") + F.lit(1)


def render_decimal(value: Column | str) -> Column:
    """The integer in decimal text: a leading minus for negatives, no plus sign, padding or blanks."""
    return _col(value).cast("string")
