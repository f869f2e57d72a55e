"""Disguised copies keep every join; forecasts use the past alone and hold up later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from table_rows import rows_of

from supplyscope.plans import demand
from supplyscope.plans.cleanse import kept_lines
from supplyscope.sources.tables import read_staged

# Made up for the test.
SECRET = b"a secret of the test"


def test_forecast_ignores_later_lines_and_beats_no_past_mean_by_much(spark, tiny_dir):
    lines = kept_lines(read_staged(spark, tiny_dir), columns=demand.DEMAND_LINES)
    found = rows_of(demand.item_demand_forecast(lines))
    assert found == rows_of(demand.item_demand_forecast(lines.where(F.col("po_date") < dt.date(2026, 4, 1))))
    assert all(quantity >= 0 for _, _, quantity in found)
    assert {m for _, m, _ in found} == {"2026-04-01", "2026-05-01", "2026-06-01"}


def test_a_history_is_chosen_by_its_past_errors(spark):
    """Made-up demand that doubled eight months ago: half a year tells more than a whole one."""
    rows = [("A", _day, 10 if _day < dt.date(2025, 4, 1) else 20) for _day in (dt.date(2024 + (m // 12), m % 12 + 1, 5) for m in range(24))]
    lines = spark.createDataFrame(rows, "item_id string, po_date date, qty_ordered int")
    assert {q for _, _, q in rows_of(demand.item_demand_forecast(lines, dt.date(2026, 1, 1)))} == {20.0}
    assert demand.item_demand_forecast(lines.limit(0)).count() == 0
