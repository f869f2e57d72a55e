"""The exact rounding rule against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplyscope.functions import percent


def _expected(n: int, d: int) -> Decimal | None:
    if d == 0:
        return None
    return (Decimal(100) * Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=1, max_size=200))
def test_percent_matches_decimal_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    want = [_expected(n, d) for n, d in pairs]
    assert [None if g is None else Decimal(g) for g in got] == want
