"""Exact rounded ratios.

``round(factor * num / den, places)`` with ties away from zero, computed on
integers so that no intermediate rounding happens: Spark's wide decimal
division keeps only six places and a double mean is inexact.  Inputs carry
``num_scale`` and ``den_scale`` decimals (2 for money, 0 for counts) and are
first turned into whole units.  A zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _units(c: Column, scale: int) -> Column:
    return (c * F.lit(10**scale)).cast(_WIDE) if scale else c.cast(_WIDE)


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative whole decimals, exact."""
    return ((a - a % b) / b).cast(_WIDE)


def round_ratio(
    num: Column,
    den: Column,
    factor: int = 1,
    places: int = 2,
    num_scale: int = 0,
    den_scale: int = 0,
    precision: int = 18,
) -> Column:
    n = _units(num, num_scale)
    d = _units(den, den_scale)
    a = n * F.lit(factor * 10 ** (places + den_scale)).cast(_WIDE)
    b = d * F.lit(10**num_scale).cast(_WIDE)
    mag = _int_div(F.abs(a) * F.lit(2) + F.abs(b), F.abs(b) * F.lit(2))
    signed = F.when((a < 0) != (b < 0), -mag).otherwise(mag)
    value = (signed / F.lit(10**places)).cast(f"decimal({precision},{places})")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(f"decimal({precision},{places})")).otherwise(value)


def percent(num: Column, den: Column, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``100 * num / den`` rounded to ``places``; NULL when ``den`` is 0 or NULL."""
    return round_ratio(num, den, factor=100, places=places, num_scale=num_scale, den_scale=den_scale)


def sql_round_ratio(num: str, den: str, factor: int = 1, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> str:
    """The same rule as DuckDB SQL text, for reference queries."""
    n = f"CAST(({num}) * {10**num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**den_scale} AS HUGEINT)"
    a = f"({n} * {factor * 10 ** (places + den_scale)})"
    b = f"({d} * {10**num_scale})"
    mag = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{mag} ELSE {mag} END)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({signed} AS DOUBLE) / {10**places} AS DECIMAL(18,{places})) END)"
    )


def sql_percent(num: str, den: str, places: int = 2, num_scale: int = 0, den_scale: int = 0) -> str:
    return sql_round_ratio(num, den, factor=100, places=places, num_scale=num_scale, den_scale=den_scale)
