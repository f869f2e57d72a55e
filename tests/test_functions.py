"""Column rules: cleaning, strict casts, exact rounding, deterministic dedup."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from supplyscope.functions import clean_text, delay_days, percent, round_ratio, strict_date, strict_decimal, strict_int
from supplyscope.operators.dedup import dedup_by_key, dedup_latest


def test_clean_text_trims_only_ascii_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("\ta\t",), (" a",), ("  ",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == ["a", "\ta\t", " a", None, None, None]


@pytest.mark.parametrize(
    "kind,value",
    [("int", ""), ("int", "1.0"), ("int", "99999999999"), ("date", "2024-03"), ("date", "2024-02-30"), ("date", "2024"), ("decimal", "1.005"), ("decimal", "NaN")],
)
def test_strict_casts_reject_bad_text(spark, kind, value):
    fn = {"int": strict_int, "date": strict_date, "decimal": strict_decimal}[kind]
    df = spark.createDataFrame([(value,)], "v string")
    with pytest.raises(Exception):
        df.select(fn(F.col("v"), "v")).collect()


def test_strict_casts_accept_good_text(spark):
    row = spark.createDataFrame([("-12", "2024-02-29", "10.5", None)], "i string, d string, m string, n string").select(
        strict_int("i"), strict_date("d"), strict_decimal("m"), strict_int("n")
    ).first()
    assert row[0] == -12 and str(row[1]) == "2024-02-29" and row[2] == D("10.50") and row[3] is None


def test_rounding_is_exact_and_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(D("201"), D("200")), (D("100") * D("1004999.99"), D("100000000")), (D("-1"), D("8")), (D("1"), D("0")), (None, D("3"))],
        "n decimal(38,2), d decimal(38,2)",
    )
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), num_scale=2, den_scale=2)).collect()]
    assert got == [D("1.01"), D("1.00"), D("-0.13"), None, None]
    pct = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "n long, d long").select(percent(F.col("n"), F.col("d"))).collect()
    assert [r[0] for r in pct] == [D("33.33"), D("66.67"), D("12.50")]


def test_delay_days_floors_at_zero_and_ignores_missing_promise(spark):
    df = spark.createDataFrame([("2025-07-15", "2025-07-10"), ("2025-07-07", "2025-07-10"), ("2025-07-07", None)], "a string, p string")
    got = [r[0] for r in df.select(delay_days(F.col("a").cast("date"), F.col("p").cast("date"))).collect()]
    assert got == [5, 0, 0]


def test_dedup_survivor_does_not_depend_on_partitioning(spark):
    rows = [("k1", "b", "x"), ("k1", "a", "y"), ("k1", "b", None), (None, "z", "1"), (None, "y", "2"), ("k2", "q", "q")]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    one = sorted(dedup_by_key(df.repartition(1), "k").collect(), key=str)
    many = sorted(dedup_by_key(df.repartition(5, "a"), "k").collect(), key=str)
    assert one == many and len(one) == 3
    assert ("k1", "b", "x") in [tuple(r) for r in one]


def test_latest_version_prefers_missing_version(spark):
    df = spark.createDataFrame([("s", "old", "2025-01-01"), ("s", "undated", None), ("t", "new", "2025-02-01")], "k string, n string, v string")
    got = {r.k: r.n for r in dedup_latest(df, "k", "v").collect()}
    assert got == {"s": "undated", "t": "new"}
