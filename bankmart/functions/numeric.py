"""Exact rounding and conditional counting helpers.

Report figures are rounded half away from zero on the decimal value of a sum
or average, never on an accumulated binary double.  Sums are therefore taken
over ``decimal(38, 10)`` and rounded with ``round`` on decimals (HALF_UP), then
returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"


def dec(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def rounded(value: Column, places: int) -> Column:
    """Round a decimal expression half away from zero and return a double."""
    return F.round(value, places).cast("double")


def rounded_in(value: Column, power: int, places: int) -> Column:
    """A decimal in units of ``10**power``, rounded once, at the digit that stays, and returned as a double."""
    return F.round(value, places - power).cast("double") / F.lit(float(10 ** power))


def multiplied(col: Column | str, weight: Column) -> Column:
    """An amount times a whole number of copies, with all its decimals."""
    return dec(col).cast("decimal(24,10)") * weight.cast("decimal(12,0)")


def count_when(cond: Column) -> Column:
    """Conditional count that is NULL over no rows, like SUM(CASE ... ELSE 0)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def is_true(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))
