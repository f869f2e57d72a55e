"""Approximate reports with bounded memory per group.

* distinct orders per supplier and month: HyperLogLog++
  (``approx_count_distinct``), a fixed-size register set per group;
* delay quantiles per supplier: Greenwald-Khanna summaries
  (``percentile_approx``), bounded by the accuracy, not by group size;
* heavy suppliers: Misra-Gries counters kept per partition in one pass over
  the lines (``mapInPandas``), merged by summing.  With ``k`` counters every
  estimate is at most ``N / (k + 1)`` below the true count and never above.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.domain import month_text
from supplyscope.plans.cleanse import cleanse_receipts, kept_lines
from supplyscope.plans.reports import received_lines
from supplyscope.sources.tables import read_staged


def approx_orders_per_supplier(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct orders per supplier and order month.

    A register set takes far more room than the few lines of a usual group, so
    the lines move to their group and not a register set per group and task."""
    dated = lines.select("supplier_id", month_text(F.col("po_date")).alias("month"), "po_id")
    return dated.repartition("supplier_id", "month").groupBy("supplier_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("po_id", relative_sd).cast("bigint").alias("orders_estimate")
    )


def approx_orders_per_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_orders_per_supplier(kept_lines(read_staged(spark, tables_dir)))


def approx_delay_quantiles(lines: DataFrame, receipts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of days late per supplier; the rank error
    is at most ``1 / accuracy`` of the supplier's lines."""
    rec = received_lines(lines, receipts)
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    agg = rec.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("supplier_id", "lines", F.col("_q")[0].cast("int").alias("delay_p50"), F.col("_q")[1].cast("int").alias("delay_p90"))


def approx_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return approx_delay_quantiles(kept_lines(s), cleanse_receipts(s.receipts_qc))


_SUMMARY_SCHEMA = "value string, counter long, seen long"


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            values = batch["value"].dropna()
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"value": counters.index.astype(str), "counter": counters.values.astype("int64"), "seen": 0})
        yield pd.concat([out, pd.DataFrame({"value": [None], "counter": [0], "seen": [seen]})], ignore_index=True)

    return summarise


def heavy_hitters(values: DataFrame, column: str, min_share: float, k: int = 2000) -> tuple[DataFrame, int]:
    """Non-NULL values of ``column`` with an estimated share of at least
    ``min_share`` of all rows (NULLs included), and that row total.
    Estimates undercount by at most ``total / (k + 1)``."""
    summaries = values.select(F.col(column).cast("string").alias("value")).mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("value").agg(F.sum("counter").alias("counter"), F.sum("seen").alias("seen")).checkpoint()
    total = merged.where(F.col("value").isNull()).agg(F.sum("seen")).first()[0] or 0
    heavy = merged.where(F.col("value").isNotNull() & (F.col("counter") >= F.lit(min_share * total)))
    return heavy.select(F.col("value").alias(column), F.col("counter").alias("estimate")), total


def approx_heavy_suppliers(lines: DataFrame, report_share: float = 0.0075, k: int = 2000) -> DataFrame:
    """Suppliers estimated to hold at least ``report_share`` of all lines
    (lines without a supplier count in the total but are never reported).

    With ``k`` counters the estimate is within ``1 / (k + 1)`` of the true
    share, so every supplier holding 1% is reported and none under 0.5%.
    """
    heavy, _ = heavy_hitters(lines, "supplier_id", report_share, k)
    return heavy.select("supplier_id", F.col("estimate").cast("bigint").alias("lines_estimate"))


def approx_heavy_suppliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_suppliers(kept_lines(read_staged(spark, tables_dir)))
