"""Relational steps shared by the reports.

Joins never force a broadcast: dimension tables (suppliers, contracts) grow
with the data, so the planner's size statistics and adaptive execution decide
between a broadcast and a sort-merge join at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left lookup of dimension attributes by exact key; unknown keys keep
    their row with NULL attributes.  ``dim`` must be unique on ``key``."""
    return fact.join(dim.select(key, *columns), on=key, how="left")


def last_receipt_per_line(receipts: DataFrame) -> DataFrame:
    """Latest receipt date and number of receipts per order line id.

    Receipts with a NULL line id form one group here; callers that join to
    lines drop it first since NULL never matches.
    """
    return receipts.groupBy("po_line_id").agg(
        F.max("receipt_date").alias("last_receipt_date"),
        F.count(F.lit(1)).alias("receipt_count"),
    )


def share_of_total(grouped: DataFrame, measure: str, out: str, pct_expr) -> DataFrame:
    """Each group's share of the grand total of ``measure``.

    Only for already aggregated inputs with few rows (one per flag): the
    unpartitioned window puts every row in one task.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return grouped.withColumn(out, pct_expr(F.col(measure), total))
