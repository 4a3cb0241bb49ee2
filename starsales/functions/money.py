"""Exact money and ratio expressions.

Spark's decimal division keeps only as many places as the 38-digit limit
allows, so rounding its quotient again can be off by one unit in the last
place for very large divisors. These helpers round a quotient half away from
zero in integer arithmetic instead, which is exact for any divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsales.schemas import MONEY_TOTAL


def _units(value: Column, places: int) -> Column:
    """``value`` scaled by 10**places as an exact integral decimal."""
    scale = F.lit(10**places).cast("decimal(5,0)")
    return (value.cast("decimal(38,4)") * scale).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    ``num`` may be a decimal with at most ``places`` decimals or an integer,
    ``den`` an integer. The result is a ``decimal(38, places)``; it is null
    when either side is null or ``den`` is 0.
    """
    c = _units(num, places)
    d = den.cast("decimal(38,0)")
    two_c = F.abs(c) * F.lit(2)
    q = F.call_function("div", two_c + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((c < 0) != (d < 0), -q).otherwise(q)
    out = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(d.isNull() | c.isNull() | (d == 0), F.lit(None)).otherwise(out)


def money_ratio(num: Column, den: Column) -> Column:
    """Money divided by a count, rounded to cents, as ``decimal(28,2)``."""
    return round_ratio(num, den, 2).cast(MONEY_TOTAL)


def share(num: Column, den: Column, places: int = 4) -> Column:
    """A share or multiple as a double rounded to ``places`` decimals.

    Null when either side is null, the divisor is not above 0 or the
    numerator is null.
    """
    ratio = round_ratio_decimals(num, den, places)
    return F.when(den > 0, ratio.cast("double"))


def round_ratio_decimals(num: Column, den: Column, places: int) -> Column:
    """``num / den`` for two decimals of scale <= 2, rounded half away from zero.

    Both sides are scaled to integer cents first, so the quotient is an exact
    ratio of integers.
    """
    return round_ratio(_units(num, 2), _units(den, 2), places)


def sum_money(col: str | Column) -> Column:
    """Exact sum of line revenue as ``decimal(28,2)``; null if all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(18,2)")).cast(MONEY_TOTAL)


def sum_units(col: str | Column) -> Column:
    """Sum of a quantity column as ``bigint``; null if all are null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("bigint")


def sql_ratio(num: str, den: str, places: int, den_scale: int = 0) -> str:
    """DuckDB text for ``num / den`` rounded to ``places`` decimals, halves away from zero.

    ``num`` may carry up to ``places + den_scale`` decimals and ``den`` up to
    ``den_scale``; both are turned into exact integers first, so the rounding
    is done in integer arithmetic. The result is a ``DECIMAL(38, places)``.
    Used by the SQL checks that sit beside the queries.
    """
    c = f"CAST(({num}) * {10 ** (places + den_scale)} AS HUGEINT)"
    n = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    unit = f"CAST('{10 ** -places:.{places}f}' AS DECIMAL({places + 1},{places}))"
    q = f"sign({c}) * sign({n}) * ((2 * abs({c}) + abs({n})) // (2 * abs({n})))"
    return f"(CASE WHEN ({n}) IS NULL OR ({c}) IS NULL OR ({n}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END)"


def sql_money_ratio(num: str, den: str) -> str:
    """Money over a count, rounded to cents, as ``DECIMAL(28,2)`` in DuckDB."""
    return f"CAST({sql_ratio(num, den, 2)} AS DECIMAL(28,2))"


def sql_share(num: str, den: str, places: int = 4) -> str:
    """Money over money as a double rounded to ``places``; null unless the divisor is above 0."""
    return f"(CASE WHEN ({den}) > 0 THEN CAST({sql_ratio(num, den, places, den_scale=2)} AS DOUBLE) END)"
