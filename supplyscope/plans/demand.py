"""Forecast of the quantity of each item to be ordered in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.plans.cleanse import kept_lines
from supplyscope.session import stored
from supplyscope.sources.tables import read_staged

DEMAND_LINES = "po_line_id item_id po_date qty_ordered"
#: First month to forecast, and how many months.
START, MONTHS = dt.date(2026, 4, 1), 3
#: Months of history whose mean is a candidate; the first is used unless another was clearly better.
HISTORIES = (12, 6, 18)
#: How much lower another history's past error must be.
CLEARLY = 0.95


def _month(day: dt.date, shift: int) -> dt.date:
    number = day.year * 12 + day.month - 1 + shift
    return dt.date(number // 12, number % 12 + 1, 1)


def mean_demand(months: int, start: dt.date) -> Column:
    """Mean monthly quantity over the ``months`` before ``start``, months without
    orders included."""
    recent = (F.col("month") >= F.lit(_month(start, -months))) & (F.col("month") < F.lit(start))
    return F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)) / F.lit(float(months))


def past_errors(monthly: DataFrame, start: dt.date) -> list[float]:
    """Each history's error had it been used for the last two quarters before
    ``start``, relative to the items' usual demand and summed over all items."""
    totals = [0.0] * len(HISTORIES)
    for back in (MONTHS, 2 * MONTHS):
        origin = _month(start, -back)
        ahead = [_month(origin, i) for i in range(MONTHS)]
        actual = [F.coalesce(F.sum(F.when(F.col("month") == F.lit(m), F.col("quantity"))), F.lit(0)).alias(f"actual_{i}") for i, m in enumerate(ahead)]
        means = monthly.groupBy("item_id").agg(*actual, *[mean_demand(h, origin).alias(f"mean_{h}") for h in HISTORIES]).where(f"mean_{HISTORIES[0]} > 0")
        errors = [F.sum(sum(F.abs(F.col(f"mean_{h}") - F.col(f"actual_{i}")) for i in range(MONTHS)) / F.col(f"mean_{HISTORIES[0]}")) for h in HISTORIES]
        totals = [t + (e or 0.0) for t, e in zip(totals, means.agg(*errors).first())]
    return totals


def item_demand_forecast(lines: DataFrame, start: dt.date = START) -> DataFrame:
    """(item_id, month, forecast_qty) for the months from ``start`` on.

    Only lines ordered before ``start`` are read.  The forecast is the mean demand
    over as many past months as would have served best lately."""
    known = lines.where(F.col("item_id").isNotNull() & (F.col("po_date") < F.lit(start)))
    monthly = stored(known.groupBy("item_id", F.trunc("po_date", "month").alias("month")).agg(F.sum("qty_ordered").alias("quantity")), "monthly-demand")
    errors = past_errors(monthly, start)
    best = min(range(len(HISTORIES)), key=errors.__getitem__)
    history = HISTORIES[best if errors[best] < CLEARLY * errors[0] else 0]
    months = F.explode(F.array(*[F.lit(_month(start, i)) for i in range(MONTHS)]))
    forecast = monthly.groupBy("item_id").agg(F.greatest(mean_demand(history, start), F.lit(0.0)).alias("forecast_qty"))
    return forecast.select("item_id", months.alias("month"), "forecast_qty")


def item_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_demand_forecast(kept_lines(read_staged(spark, tables_dir), columns=DEMAND_LINES))
