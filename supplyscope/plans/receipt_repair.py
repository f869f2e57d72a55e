"""Receipts whose order line is missing or unknown, led back to their line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.plans.cleanse import cleanse_receipts, kept_lines, with_cleansed
from supplyscope.plans.reports import not_cancelled
from supplyscope.session import fresh_folder, stored
from supplyscope.sources.specs import CANCELLED_LINE_STATUS
from supplyscope.sources.tables import TableStore, read_staged

REPAIR_LINES = "po_line_id po_id po_date qty_ordered po_status"


def receipt_line_repair(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """A row per lost receipt: how many lines of its order may be the right one, and
    that line if there is just one.

    A line may be right if it was ordered earlier, is not cancelled and not fully
    received.  Lines whose open quantity is exactly the received one come before all
    others.  Each receipt is judged alone."""
    named = receipts.where(F.col("po_line_id").isNotNull()).groupBy("po_line_id").agg(F.sum("qty_received").alias("received"))
    live = lines.where(not_cancelled(F.col("po_status"))).join(named, "po_line_id", "left")
    open_quantity = F.col("qty_ordered") - F.coalesce("received", F.lit(0))
    candidates = live.select("po_id", "po_date", F.col("po_line_id").alias("line_id"), open_quantity.alias("open")).where("open > 0")
    lost = receipts.select("receipt_id", "po_id", "receipt_date", "qty_received", "po_line_id").join(lines.select("po_line_id"), "po_line_id", "left_anti")
    fits = (lost["po_id"] == candidates["po_id"]) & (candidates["po_date"] < lost["receipt_date"])
    exact = F.when(F.col("open") == F.col("qty_received"), F.col("line_id"))
    found = lost.join(candidates, fits, "left").groupBy("receipt_id", lost["po_id"]).agg(
        F.count("open").alias("all"), F.count_if(F.col("open") == F.col("qty_received")).alias("exact"), F.max("line_id").alias("any_line"), F.max(exact).alias("exact_line")
    )
    number = F.when(F.col("exact") > 0, F.col("exact")).otherwise(F.col("all"))
    return found.select(
        "receipt_id", "po_id", number.alias("candidates"), F.when(number == 1, F.coalesce("exact_line", "any_line")).alias("found_po_line_id")
    )


def repair_receipts(store: TableStore, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Store the cleansed receipts with the line ids that were found; returns the
    report of all lost receipts."""
    report = stored(receipt_line_repair(receipts, lines), "lost-receipts")
    found = report.where(F.col("found_po_line_id").isNotNull()).select(F.col("receipt_id").alias("_id"), "found_po_line_id")
    joined = receipts.join(found, F.col("receipt_id").eqNullSafe(F.col("_id")), "left")
    line_id = F.coalesce("found_po_line_id", "po_line_id").alias("po_line_id")
    store.replace_layer("dds", {"receipts_qc": joined.select(*[line_id if c == "po_line_id" else c for c in receipts.columns])})
    return report


def receipt_line_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return repair_receipts(TableStore(spark, fresh_folder(spark, "repaired-receipts")), cleanse_receipts(s.receipts_qc), kept_lines(s, columns=REPAIR_LINES))


# Reference SQL (DuckDB) over the staged tables.

RECEIPT_LINE_REPAIR_SQL = with_cleansed(
    "SELECT receipt_id, po_id, CAST(CASE WHEN exact > 0 THEN exact ELSE every END AS BIGINT) AS candidates, "
    "CASE WHEN exact = 1 THEN exact_line WHEN exact = 0 AND every = 1 THEN any_line END AS found_po_line_id FROM ("
    "SELECT r.receipt_id, r.po_id, count(o.open) AS every, count(*) FILTER (o.open = r.qty_received) AS exact, "
    "max(o.po_line_id) AS any_line, max(o.po_line_id) FILTER (o.open = r.qty_received) AS exact_line FROM kept_receipts AS r "
    "LEFT JOIN open_lines AS o ON o.po_id = r.po_id AND o.po_date < r.receipt_date AND o.open > 0 "
    "WHERE NOT EXISTS (SELECT 1 FROM kept_lines AS l WHERE l.po_line_id = r.po_line_id) GROUP BY r.receipt_id, r.po_id)",
    "open_lines AS (SELECT l.*, l.qty_ordered - coalesce((SELECT sum(r.qty_received) FROM kept_receipts AS r WHERE r.po_line_id = l.po_line_id), 0) AS open "
    f"FROM kept_lines AS l WHERE l.po_status IS NULL OR l.po_status <> '{CANCELLED_LINE_STATUS}')",
    lines=REPAIR_LINES,
)
