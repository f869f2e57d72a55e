"""Operational reports over the cleansed tables.

All reports read the kept lines (one row per order line, flagged by contract
existence) and the kept receipts.  Common plan choices:

* receipts are aggregated to one row per order line before meeting lines;
* fact rows are pre-aggregated on (key, date) or per key before they join a
  dimension, so a hot supplier or contract becomes one row per map task;
* ranks and running shares over suppliers use a range-partitioned prefix sum
  (:mod:`supplyscope.operators.prefix`), never a single-task window;
* windows partitioned by a group run over already aggregated rows whose count
  is bounded by distinct values (flags, months, delay days), not by lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.domain import delay_days, month_text, week_start
from supplyscope.functions.ratios import percent, round_ratio, sql_percent, sql_round_ratio
from supplyscope.operators.prefix import global_running
from supplyscope.operators.relational import lookup
from supplyscope.plans.cleanse import cleanse_contracts, cleanse_receipts, cleanse_suppliers, kept_lines, with_cleansed
from supplyscope.plans.marts import off_contract_spend, reason_label
from supplyscope.sources.specs import (
    ACTIVE_CONTRACT_STATUS,
    BLOCKED_SUPPLIER_STATUS,
    CANCELLED_LINE_STATUS,
    FLAG_EXPIRED,
    FLAG_IN_CONTRACT,
    FLAG_NO_CONTRACT,
)
from supplyscope.sources.tables import Staged, read_staged

# The business day the reports are evaluated at.
AS_OF = dt.date(2026, 6, 30)

#: The columns that each report reads of the order lines and of the receipts.
READS: dict[str, tuple[str, str]] = {
    "supplier_scorecard": ("po_line_id supplier_id amount promised_delivery_date contract_flag", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "otif_by_supplier": ("po_line_id supplier_id qty_ordered promised_delivery_date po_status", "po_line_id receipt_date qty_received"),
    "monthly_supplier_delay": ("po_line_id po_date supplier_id promised_delivery_date", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "top_late_suppliers": ("po_line_id supplier_id promised_delivery_date", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "delay_histogram": ("po_line_id supplier_id promised_delivery_date", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "exact_delay_percentiles": ("po_line_id supplier_id promised_delivery_date", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "lead_time_vs_agreed": ("po_line_id po_date supplier_id contract_id promised_delivery_date", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "open_overdue_lines": ("po_line_id supplier_id qty_ordered promised_delivery_date po_status", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "delivery_balance": ("po_line_id qty_ordered", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "split_deliveries": ("po_line_id supplier_id promised_delivery_date", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "receipt_gaps": ("", "receipt_id po_line_id receipt_date"),
    "monthly_contract_share": ("po_date amount contract_flag", ""),
    "category_flag_spend": ("category amount contract_flag", ""),
    "spend_cube": ("dept_id category amount contract_flag", ""),
    "buyer_off_contract": ("buyer amount contract_flag", ""),
    "dept_top_suppliers": ("supplier_id dept_id amount", ""),
    "spend_by_contract_currency": ("contract_id amount", ""),
    "supplier_abc_class": ("supplier_id amount", ""),
    "item_price_stats": ("supplier_id item_id qty_ordered unit_price", ""),
    "price_outliers": ("po_line_id supplier_id item_id unit_price", ""),
    "blocked_supplier_spend": ("po_date supplier_id amount", ""),
    "contract_expiry_watch": ("po_date contract_id amount", ""),
    "contract_utilization": ("po_date contract_id amount", ""),
    "reject_reason_pareto": ("", "reject_reason qty_rejected"),
    "quality_trend_monthly": ("po_line_id category", "po_line_id receipt_date qty_received qty_rejected"),
    "warehouse_weekly_receipts": ("", "receipt_date warehouse qty_received"),
    "receipts_before_order": ("po_line_id po_date supplier_id", "receipt_id po_line_id receipt_date"),
    "supplier_price_drift": ("po_date supplier_id item_id unit_price", ""),
    "receipt_reason_by_warehouse": ("", "warehouse qty_rejected reject_reason"),
    "buyer_lead_time": ("po_date contract_id buyer category promised_delivery_date", ""),
    "supplier_concentration": ("supplier_id category amount", ""),
    "supplier_scorecard_monthly": ("po_line_id po_date supplier_id amount promised_delivery_date contract_flag", "po_line_id receipt_date qty_received qty_accepted qty_rejected"),
    "contract_renewal_gap": ("po_date supplier_id amount", ""),
    "contract_category_mismatch": ("contract_id category amount", ""),
}


def receipt_facts_per_line(receipts: DataFrame) -> DataFrame:
    """One row per order line id with its receipt count, last date and
    quantity sums (NULL quantities skipped)."""
    return (
        receipts.where(F.col("po_line_id").isNotNull())
        .groupBy("po_line_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.max("receipt_date").alias("last_receipt_date"),
            F.sum("qty_received").cast("bigint").alias("qty_received"),
            F.sum("qty_accepted").cast("bigint").alias("qty_accepted"),
            F.sum("qty_rejected").cast("bigint").alias("qty_rejected"),
        )
    )


def received_lines(lines: DataFrame, receipts: DataFrame, *extra: str) -> DataFrame:
    """Kept lines that have a kept receipt, with their delay and receipt facts."""
    facts = receipt_facts_per_line(receipts)
    cols = ["po_line_id", "supplier_id", "promised_delivery_date", *extra]
    return (
        lines.select(*dict.fromkeys(cols))
        .join(facts, "po_line_id", "inner")
        .withColumn("delay_days", delay_days(F.col("last_receipt_date"), F.col("promised_delivery_date")))
    )


def _delayed_count() -> Column:
    return F.sum(F.when(F.col("delay_days") > 0, 1).otherwise(0)).cast("bigint")


def _staged(spark: SparkSession, tables_dir: str) -> Staged:
    return read_staged(spark, tables_dir)


def _lines_receipts(spark: SparkSession, tables_dir: str, report: str) -> tuple[DataFrame, DataFrame, Staged]:
    s = _staged(spark, tables_dir)
    return kept_lines(s, columns=READS[report][0]), cleanse_receipts(s.receipts_qc, columns=READS[report][1]), s


def _reads(report: str) -> dict[str, str | None]:
    return dict(zip(("lines", "receipts"), READS[report]))


# Lateness


def supplier_scorecard(lines: DataFrame, receipts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per supplier: spend, off-contract share, lateness and rejects."""
    facts = receipt_facts_per_line(receipts)
    per_line = (
        lines.where(F.col("supplier_id").isNotNull())
        .select("po_line_id", "supplier_id", "amount", "contract_flag", "promised_delivery_date")
        .join(facts, "po_line_id", "left")
        .withColumn("delay_days", delay_days(F.col("last_receipt_date"), F.col("promised_delivery_date")))
    )
    received = F.col("receipts").isNotNull()
    agg = per_line.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines_total"),
        F.sum("amount").alias("spend_total"),
        F.sum(F.when(F.col("contract_flag") == FLAG_NO_CONTRACT, F.col("amount")).otherwise(F.lit(0))).alias("_off"),
        F.sum(F.when(received, 1).otherwise(0)).cast("bigint").alias("received_lines"),
        F.sum(F.when(received & (F.col("delay_days") > 0), 1).otherwise(0)).cast("bigint").alias("delayed_lines"),
        F.coalesce(F.sum("qty_received"), F.lit(0)).cast("bigint").alias("qty_received_total"),
        F.coalesce(F.sum("qty_rejected"), F.lit(0)).cast("bigint").alias("qty_rejected_total"),
    )
    named = lookup(agg, suppliers, "supplier_id", ["supplier_name"])
    return named.select(
        "supplier_id",
        "supplier_name",
        "lines_total",
        "spend_total",
        percent(F.col("_off"), F.col("spend_total"), num_scale=2, den_scale=2).alias("no_contract_share_pct"),
        "received_lines",
        "delayed_lines",
        percent(F.col("delayed_lines"), F.col("received_lines")).alias("delayed_share_pct"),
        "qty_received_total",
        "qty_rejected_total",
        percent(F.col("qty_rejected_total"), F.col("qty_received_total")).alias("reject_share_pct"),
    )


def supplier_scorecard_job(spark, tables_dir):
    lines, receipts, s = _lines_receipts(spark, tables_dir, "supplier_scorecard")
    return supplier_scorecard(lines, receipts, cleanse_suppliers(s.suppliers))


def not_cancelled(status: Column) -> Column:
    """True for any order-line status except cancelled, NULL included."""
    return status.isNull() | (status != F.lit(CANCELLED_LINE_STATUS))


def otif_by_supplier(lines: DataFrame, receipts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of due lines whose full ordered quantity arrived by the promised
    date."""
    due = lines.where(
        F.col("supplier_id").isNotNull()
        & not_cancelled(F.col("po_status"))
        & F.col("promised_delivery_date").isNotNull()
        & (F.col("promised_delivery_date") <= F.lit(as_of))
    ).select("po_line_id", "supplier_id", "qty_ordered", "promised_delivery_date")
    on_time = F.when(F.col("receipt_date") <= F.col("promised_delivery_date"), F.col("qty_received"))
    flagged = (
        due.join(receipts.select("po_line_id", "receipt_date", "qty_received"), "po_line_id", "left")
        .groupBy("po_line_id", "supplier_id", "qty_ordered")
        .agg(F.coalesce(F.sum(on_time), F.lit(0)).alias("_on_time_qty"))
        .withColumn("_otif", F.col("_on_time_qty") >= F.col("qty_ordered"))
    )
    agg = flagged.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("due_lines"), F.sum(F.when(F.col("_otif"), 1).otherwise(0)).cast("bigint").alias("otif_lines")
    )
    return agg.select("supplier_id", "due_lines", "otif_lines", percent(F.col("otif_lines"), F.col("due_lines")).alias("otif_pct"))


def otif_by_supplier_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "otif_by_supplier")
    return otif_by_supplier(lines, receipts)


def monthly_supplier_delay(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lateness per supplier and order month over received lines."""
    rec = received_lines(lines, receipts, "po_date").withColumn("month", month_text(F.col("po_date")))
    agg = rec.groupBy("supplier_id", "month").agg(
        F.count(F.lit(1)).alias("lines_total"), _delayed_count().alias("lines_delayed"), F.max("delay_days").alias("max_delay_days")
    )
    return agg.select(
        "supplier_id",
        "month",
        "lines_total",
        "lines_delayed",
        percent(F.col("lines_delayed"), F.col("lines_total")).alias("delayed_share_pct"),
        "max_delay_days",
    )


def monthly_supplier_delay_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "monthly_supplier_delay")
    return monthly_supplier_delay(lines, receipts)


def top_late_suppliers(lines: DataFrame, receipts: DataFrame, min_lines: int = 20, top: int = 10) -> DataFrame:
    """The ``top`` suppliers by late share among those with at least
    ``min_lines`` received lines; a bounded top-k, not a full sort."""
    rec = received_lines(lines.where(F.col("supplier_id").isNotNull()), receipts)
    agg = rec.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("lines_total"), _delayed_count().alias("lines_delayed"))
    ranked = (
        agg.where(F.col("lines_total") >= min_lines)
        .select("supplier_id", "lines_total", "lines_delayed", percent(F.col("lines_delayed"), F.col("lines_total")).alias("delayed_share_pct"))
        .orderBy(F.col("delayed_share_pct").desc(), F.col("lines_delayed").desc(), F.col("supplier_id").asc())
        .limit(top)
    )
    order = Window.orderBy(F.col("delayed_share_pct").desc(), F.col("lines_delayed").desc(), F.col("supplier_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("late_rank"), "supplier_id", "lines_total", "lines_delayed", "delayed_share_pct"
    )


def top_late_suppliers_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "top_late_suppliers")
    return top_late_suppliers(lines, receipts)


# Delay bucket labels with their inclusive upper bounds in days.
DELAY_BUCKETS = (("0", 0), ("1-3", 3), ("4-7", 7), ("8-14", 14), ("15-30", 30))
DELAY_BUCKET_OVER = "31+"


def delay_bucket(days: Column) -> Column:
    """The label of the delay bucket a number of late days falls in."""
    expr = None
    for label, upper in DELAY_BUCKETS:
        expr = F.when(days <= upper, F.lit(label)) if expr is None else expr.when(days <= upper, F.lit(label))
    return expr.otherwise(F.lit(DELAY_BUCKET_OVER))


def delay_histogram(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Received lines per delay bucket and their share of all received lines."""
    rec = received_lines(lines, receipts)
    agg = rec.groupBy(delay_bucket(F.col("delay_days")).alias("bucket")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    return agg.select("bucket", "lines", percent(F.col("lines"), total).alias("share_pct"))


def delay_histogram_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "delay_histogram")
    return delay_histogram(lines, receipts)


def exact_percentiles(values: DataFrame, key: str, value: str, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact lower quantiles per group: for each ``name: (num, den)`` the
    smallest value v with at least ``ceil(num/den * n)`` group rows <= v.

    Rows are first counted per (group, value), so each group's window holds
    one row per distinct value rather than one per input row.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        key, value, F.sum("_c").over(by_value).alias("_cum"), F.sum("_c").over(Window.partitionBy(key)).alias("_n")
    )
    aggs = [F.max("_n").alias("lines")]
    for name, (num, den) in quantiles.items():
        need = F.floor((F.col("_n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return cum.groupBy(key).agg(*aggs)


def exact_delay_percentiles(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of days late per supplier."""
    rec = received_lines(lines, receipts)
    out = exact_percentiles(rec, "supplier_id", "delay_days", {"delay_p50": (1, 2), "delay_p90": (9, 10)})
    return out.select("supplier_id", F.col("lines").cast("bigint"), F.col("delay_p50").cast("int"), F.col("delay_p90").cast("int"))


def exact_delay_percentiles_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "exact_delay_percentiles")
    return exact_delay_percentiles(lines, receipts)


def lead_time_vs_agreed(lines: DataFrame, receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Days from order to last receipt against the contract's agreed lead.

    Received lines are first counted per (contract, supplier, actual days),
    so a busy contract meets its single contract row as a handful of rows.
    """
    rec = received_lines(lines.where(F.col("contract_id").isNotNull()), receipts, "po_date", "contract_id")
    per_days = rec.groupBy("contract_id", "supplier_id", F.datediff("last_receipt_date", "po_date").alias("_actual")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    agreed = contracts.where(F.col("agreed_lead_time_days").isNotNull()).select("contract_id", "agreed_lead_time_days")
    paired = per_days.join(agreed, "contract_id")
    agg = paired.groupBy("supplier_id").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum(F.col("_actual") * F.col("_n")).cast("bigint").alias("_sa"),
        F.sum(F.col("agreed_lead_time_days") * F.col("_n")).cast("bigint").alias("_sg"),
        F.sum(F.when(F.col("_actual") > F.col("agreed_lead_time_days"), F.col("_n")).otherwise(0)).cast("bigint").alias("lines_over_agreed"),
    )
    return agg.select(
        "supplier_id",
        "lines",
        round_ratio(F.col("_sa"), F.col("lines")).alias("avg_actual_days"),
        round_ratio(F.col("_sg"), F.col("lines")).alias("avg_agreed_days"),
        "lines_over_agreed",
    )


def lead_time_vs_agreed_job(spark, tables_dir):
    lines, receipts, s = _lines_receipts(spark, tables_dir, "lead_time_vs_agreed")
    return lead_time_vs_agreed(lines, receipts, cleanse_contracts(s.contracts))


def open_overdue_lines(lines: DataFrame, receipts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Lines past their promised date and not delivered in full: the lines
    the lateness mart cannot see."""
    facts = receipt_facts_per_line(receipts).select("po_line_id", "qty_received")
    candidates = lines.where(not_cancelled(F.col("po_status")) & (F.col("promised_delivery_date") < F.lit(as_of))).select(
        "po_line_id", "supplier_id", "promised_delivery_date", "qty_ordered"
    )
    joined = candidates.join(facts, "po_line_id", "left").withColumn("qty_received", F.coalesce(F.col("qty_received"), F.lit(0)).cast("bigint"))
    return joined.where(F.col("qty_received") < F.col("qty_ordered")).select(
        "po_line_id",
        "supplier_id",
        "promised_delivery_date",
        "qty_ordered",
        "qty_received",
        F.datediff(F.lit(as_of), F.col("promised_delivery_date")).alias("days_overdue"),
    )


def open_overdue_lines_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "open_overdue_lines")
    return open_overdue_lines(lines, receipts)


def delivery_balance(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per received line: ordered against received and accepted quantity,
    marked short, full or over."""
    facts = receipt_facts_per_line(receipts)
    joined = lines.select("po_line_id", "qty_ordered").join(facts, "po_line_id", "inner")
    balance = (
        F.when(F.col("qty_received") < F.col("qty_ordered"), "short")
        .when(F.col("qty_received") == F.col("qty_ordered"), "full")
        .when(F.col("qty_received") > F.col("qty_ordered"), "over")
    )
    return joined.select("po_line_id", "qty_ordered", "receipts", "qty_received", "qty_accepted", balance.alias("balance"))


def delivery_balance_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "delivery_balance")
    return delivery_balance(lines, receipts)


def split_deliveries(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per supplier, how many received lines came in more than one delivery."""
    rec = received_lines(lines, receipts)
    agg = rec.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum(F.when(F.col("receipts") >= 2, 1).otherwise(0)).cast("bigint").alias("split_lines"),
    )
    return agg.select("supplier_id", "received_lines", "split_lines", percent(F.col("split_lines"), F.col("received_lines")).alias("split_share_pct"))


def split_deliveries_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "split_deliveries")
    return split_deliveries(lines, receipts)


def receipt_gaps(receipts: DataFrame) -> DataFrame:
    """Each receipt's position among its line's deliveries and the days since
    the previous one."""
    w = Window.partitionBy("po_line_id").orderBy("receipt_date", "receipt_id")
    r = receipts.where(F.col("po_line_id").isNotNull())
    return r.select(
        "receipt_id",
        "po_line_id",
        F.row_number().over(w).cast("int").alias("receipt_seq"),
        F.datediff(F.col("receipt_date"), F.lag("receipt_date").over(w)).alias("days_since_previous"),
    )


def receipt_gaps_job(spark, tables_dir):
    return receipt_gaps(cleanse_receipts(_staged(spark, tables_dir).receipts_qc, columns=READS["receipt_gaps"][1]))


# Spend


def monthly_contract_share(lines: DataFrame) -> DataFrame:
    """Spend per order month and contract flag with the flag's share of the
    month; the share window runs over at most three rows per month."""
    agg = lines.groupBy(month_text(F.col("po_date")).alias("month"), "contract_flag").agg(F.sum("amount").alias("amount_total"))
    month_total = F.sum("amount_total").over(Window.partitionBy("month"))
    return agg.select(
        "month", "contract_flag", "amount_total", percent(F.col("amount_total"), month_total, num_scale=2, den_scale=2).alias("share_pct")
    )


def monthly_contract_share_job(spark, tables_dir):
    return monthly_contract_share(kept_lines(_staged(spark, tables_dir), columns=READS["monthly_contract_share"][0]))


def category_flag_spend(lines: DataFrame) -> DataFrame:
    """Spend per category split into columns by contract coverage (a pivot
    written as conditional sums, so no distinct-value pass is needed)."""

    def part(flag: str) -> Column:
        return F.sum(F.when(F.col("contract_flag") == flag, F.col("amount")).otherwise(F.lit(0)))

    return lines.groupBy("category").agg(
        part(FLAG_IN_CONTRACT).alias("amount_in_contract"),
        part(FLAG_EXPIRED).alias("amount_expired"),
        part(FLAG_NO_CONTRACT).alias("amount_no_contract"),
        F.sum("amount").alias("amount_total"),
    )


def category_flag_spend_job(spark, tables_dir):
    return category_flag_spend(kept_lines(_staged(spark, tables_dir), columns=READS["category_flag_spend"][0]))


def spend_cube(lines: DataFrame) -> DataFrame:
    """Spend over every combination and subtotal of department, category and
    contract flag; ``grouping_id`` bits are 4, 2, 1 for rolled-up columns.
    Lines are summed per combination first, so only those sums are copied into
    the eight groupings."""
    keys = ["dept_id", "category", "contract_flag"]
    sums = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount"))
    return sums.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("_lines").alias("lines"),
        F.sum("_amount").cast(sums.schema["_amount"].dataType).alias("amount_total"),
    )


def spend_cube_job(spark, tables_dir):
    return spend_cube(kept_lines(_staged(spark, tables_dir), columns=READS["spend_cube"][0]))


def buyer_off_contract(lines: DataFrame) -> DataFrame:
    """Off-contract spend and share per buyer, buyers with off-contract
    spend only."""
    return off_contract_spend(lines, "buyer")


def buyer_off_contract_job(spark, tables_dir):
    return buyer_off_contract(kept_lines(_staged(spark, tables_dir), columns=READS["buyer_off_contract"][0]))


def dept_top_suppliers(lines: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` largest suppliers by spend per department, ties sharing a
    rank (so a department can list more)."""
    spend = (
        lines.where(F.col("dept_id").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy("dept_id", "supplier_id")
        .agg(F.sum("amount").alias("amount_total"))
    )
    rank = F.rank().over(Window.partitionBy("dept_id").orderBy(F.col("amount_total").desc())).cast("int")
    return spend.select("dept_id", "supplier_id", "amount_total", rank.alias("spend_rank")).where(F.col("spend_rank") <= top)


def dept_top_suppliers_job(spark, tables_dir):
    return dept_top_suppliers(kept_lines(_staged(spark, tables_dir), columns=READS["dept_top_suppliers"][0]))


def spend_by_contract_currency(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Spend by the currency of the contract each line cites.  Lines are
    summed per contract id first, so the join sees one row per id."""
    per_contract = lines.groupBy("contract_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    with_currency = per_contract.join(contracts.select("contract_id", "currency"), "contract_id", "left")
    return with_currency.groupBy("currency").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.sum("_s").cast("decimal(28,2)").alias("amount_total")
    )


def spend_by_contract_currency_job(spark, tables_dir):
    s = _staged(spark, tables_dir)
    return spend_by_contract_currency(kept_lines(s, columns=READS["spend_by_contract_currency"][0]), cleanse_contracts(s.contracts))


def supplier_abc_class(lines: DataFrame, a_limit: int = 80, b_limit: int = 95) -> DataFrame:
    """ABC class by cumulative share of spend: A while the share before a
    supplier is below ``a_limit`` percent, B below ``b_limit``, else C."""
    spend = lines.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(F.sum("amount").alias("amount_total"))
    ranked = global_running(
        spend, [F.col("amount_total").desc(), F.col("supplier_id").asc()], "amount_total", position="spend_rank", running="_cum", total="_total"
    )
    before = F.col("_cum") - F.col("amount_total")
    abc = (
        F.when(before * 100 < F.col("_total") * a_limit, "A")
        .when(before * 100 < F.col("_total") * b_limit, "B")
        .otherwise("C")
    )
    return ranked.select(
        "supplier_id",
        "amount_total",
        F.col("spend_rank").cast("bigint"),
        percent(F.col("_cum"), F.col("_total"), num_scale=2, den_scale=2).alias("cumulative_share_pct"),
        abc.alias("abc_class"),
    )


def supplier_abc_class_job(spark, tables_dir):
    return supplier_abc_class(kept_lines(_staged(spark, tables_dir), columns=READS["supplier_abc_class"][0]))


def item_price_stats(lines: DataFrame) -> DataFrame:
    """Lines, ordered quantity and unit price range and mean per item and
    supplier."""
    agg = lines.groupBy("item_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty_ordered").cast("bigint").alias("qty_total"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum("unit_price").alias("_sum_price"),
    )
    return agg.select(
        "item_id",
        "supplier_id",
        "lines",
        "qty_total",
        "min_unit_price",
        "max_unit_price",
        round_ratio(F.col("_sum_price"), F.col("lines"), num_scale=2).alias("avg_unit_price"),
    )


def item_price_stats_job(spark, tables_dir):
    return item_price_stats(kept_lines(_staged(spark, tables_dir), columns=READS["item_price_stats"][0]))


def price_outliers(lines: DataFrame, factor: int = 3) -> DataFrame:
    """Lines priced above ``factor`` times their item's median unit price
    (the lower median: smallest price with at least half the lines at or
    below it)."""
    priced = lines.where(F.col("item_id").isNotNull())
    medians = exact_percentiles(priced, "item_id", "unit_price", {"median_price": (1, 2)}).select("item_id", "median_price")
    joined = priced.select("po_line_id", "item_id", "supplier_id", "unit_price").join(medians, "item_id")
    return joined.where(F.col("unit_price") > F.col("median_price") * factor).select(
        "po_line_id",
        "item_id",
        "supplier_id",
        "unit_price",
        F.col("median_price").cast("decimal(18,2)").alias("median_price"),
        round_ratio(F.col("unit_price"), F.col("median_price"), num_scale=2, den_scale=2).alias("price_ratio"),
    )


def price_outliers_job(spark, tables_dir):
    return price_outliers(kept_lines(_staged(spark, tables_dir), columns=READS["price_outliers"][0]))


def blocked_supplier_spend(lines: DataFrame, suppliers: DataFrame, blocked: str = BLOCKED_SUPPLIER_STATUS) -> DataFrame:
    """Spend with suppliers whose current master record is blocked; lines
    are summed per supplier before meeting the supplier list."""
    per_supplier = lines.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount_total"), F.max("po_date").alias("last_po_date")
    )
    blocked_ids = suppliers.where(F.col("status") == blocked).select("supplier_id")
    return per_supplier.join(blocked_ids, "supplier_id", "left_semi").select("supplier_id", "lines", "amount_total", "last_po_date")


def blocked_supplier_spend_job(spark, tables_dir):
    s = _staged(spark, tables_dir)
    return blocked_supplier_spend(kept_lines(s, columns=READS["blocked_supplier_spend"][0]), cleanse_suppliers(s.suppliers))


def contract_expiry_watch(lines: DataFrame, contracts: DataFrame, as_of: dt.date = AS_OF, horizon_days: int = 30, recent_days: int = 90) -> DataFrame:
    """Active contracts ending within ``horizon_days`` of ``as_of`` with
    their spend over the ``recent_days`` up to and including ``as_of``."""
    d = F.lit(as_of)
    expiring = contracts.where(
        (F.col("status") == ACTIVE_CONTRACT_STATUS) & F.col("end_date").between(d, F.date_add(d, horizon_days))
    ).select("contract_id", "supplier_id", "end_date")
    recent = (
        lines.where(F.col("contract_id").isNotNull() & F.col("po_date").between(F.date_sub(d, recent_days - 1), d))
        .groupBy("contract_id")
        .agg(F.sum("amount").alias("_recent"))
    )
    joined = expiring.join(recent, "contract_id", "left")
    return joined.select(
        "contract_id",
        "supplier_id",
        "end_date",
        F.datediff(F.col("end_date"), d).alias("days_left"),
        F.coalesce(F.col("_recent"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("amount_last_90d"),
    )


def contract_expiry_watch_job(spark, tables_dir):
    s = _staged(spark, tables_dir)
    return contract_expiry_watch(kept_lines(s, columns=READS["contract_expiry_watch"][0]), cleanse_contracts(s.contracts))


def contract_utilization(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract: spend under it, first and last order date, and spend
    ordered outside its validity dates.  Lines are summed per (contract,
    order date) first: whether a line is outside depends only on those."""
    per_day = (
        lines.where(F.col("contract_id").isNotNull())
        .groupBy("contract_id", "po_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    )
    joined = per_day.join(contracts.select("contract_id", "start_date", "end_date"), "contract_id")
    outside = (F.col("po_date") < F.col("start_date")) | (F.col("po_date") > F.col("end_date"))
    agg = joined.groupBy("contract_id").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum("_s").alias("amount_total"),
        F.min("po_date").alias("first_po_date"),
        F.max("po_date").alias("last_po_date"),
        F.sum(F.when(F.coalesce(outside, F.lit(False)), F.col("_s")).otherwise(F.lit(0))).alias("amount_outside"),
    )
    return agg.select(
        "contract_id", "lines", F.col("amount_total").cast("decimal(28,2)"), "first_po_date", "last_po_date", F.col("amount_outside").cast("decimal(28,2)")
    )


def contract_utilization_job(spark, tables_dir):
    s = _staged(spark, tables_dir)
    return contract_utilization(kept_lines(s, columns=READS["contract_utilization"][0]), cleanse_contracts(s.contracts))


# Quality


def reject_reason_pareto(receipts: DataFrame) -> DataFrame:
    """Reject reasons ranked by rejected quantity with share and cumulative
    share."""
    rejected = receipts.where(F.col("qty_rejected") > 0)
    totals = rejected.groupBy(reason_label(F.col("reject_reason")).alias("reason")).agg(
        F.sum("qty_rejected").cast("bigint").alias("qty_rejected_total")
    )
    ranked = global_running(
        totals, [F.col("qty_rejected_total").desc(), F.col("reason").asc()], "qty_rejected_total", position="reason_rank", running="_cum", total="_total"
    )
    return ranked.select(
        "reason",
        "qty_rejected_total",
        percent(F.col("qty_rejected_total"), F.col("_total")).alias("share_pct"),
        F.col("reason_rank").cast("int"),
        percent(F.col("_cum"), F.col("_total")).alias("cumulative_share_pct"),
    )


def reject_reason_pareto_job(spark, tables_dir):
    return reject_reason_pareto(cleanse_receipts(_staged(spark, tables_dir).receipts_qc, columns=READS["reject_reason_pareto"][1]))


def quality_trend_monthly(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Received and rejected quantity and reject share per purchase category
    and receipt month."""
    per = (
        receipts.where(F.col("po_line_id").isNotNull())
        .groupBy("po_line_id", month_text(F.col("receipt_date")).alias("month"))
        .agg(F.sum("qty_received").cast("bigint").alias("_rec"), F.sum("qty_rejected").cast("bigint").alias("_rej"))
    )
    paired = per.join(lines.select("po_line_id", "category"), "po_line_id")
    agg = paired.groupBy("category", "month").agg(
        F.sum("_rec").cast("bigint").alias("qty_received_total"), F.sum("_rej").cast("bigint").alias("qty_rejected_total")
    )
    return agg.select(
        "category",
        "month",
        "qty_received_total",
        "qty_rejected_total",
        percent(F.col("qty_rejected_total"), F.col("qty_received_total")).alias("reject_share_pct"),
    )


def quality_trend_monthly_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "quality_trend_monthly")
    return quality_trend_monthly(lines, receipts)


def warehouse_weekly_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts and received quantity per warehouse and calendar week
    (weeks start on Monday)."""
    return receipts.groupBy("warehouse", week_start(F.col("receipt_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("qty_received").cast("bigint").alias("qty_received_total")
    )


def warehouse_weekly_receipts_job(spark, tables_dir):
    return warehouse_weekly_receipts(cleanse_receipts(_staged(spark, tables_dir).receipts_qc, columns=READS["warehouse_weekly_receipts"][1]))


# Reference SQL (DuckDB) over the staged tables.


_D = f"DATE '{AS_OF.isoformat()}'"
_RF = (
    "rf AS (SELECT po_line_id, count(*) AS receipts, max(receipt_date) AS last_receipt_date, "
    "CAST(sum(qty_received) AS BIGINT) AS qr, CAST(sum(qty_accepted) AS BIGINT) AS qa, CAST(sum(qty_rejected) AS BIGINT) AS qj "
    "FROM kept_receipts WHERE po_line_id IS NOT NULL GROUP BY po_line_id)"
)
_RL = (
    "rl AS (SELECT l.*, rf.receipts, rf.last_receipt_date, rf.qr, rf.qa, rf.qj, "
    "CAST(greatest(date_diff('day', l.promised_delivery_date, rf.last_receipt_date), 0) AS INTEGER) AS delay_days "
    "FROM kept_lines AS l JOIN rf ON rf.po_line_id = l.po_line_id)"
)
_DELAYED = "sum(CASE WHEN delay_days > 0 THEN 1 ELSE 0 END)"
_OFF = "sum(CASE WHEN contract_flag = 'no_contract' THEN amount ELSE 0 END)"
_NOT_CANCELLED = f"(po_status IS NULL OR po_status <> '{CANCELLED_LINE_STATUS}')"


def _rl(body: str, *more: str, **columns: str | None) -> str:
    return with_cleansed(body, _RF, _RL, *more, **columns)


SUPPLIER_SCORECARD_SQL = with_cleansed(
    "SELECT l.supplier_id, s.supplier_name, count(*) AS lines_total, sum(l.amount) AS spend_total, "
    + sql_percent("sum(CASE WHEN l.contract_flag = 'no_contract' THEN l.amount ELSE 0 END)", "sum(l.amount)", num_scale=2, den_scale=2)
    + " AS no_contract_share_pct, count(rf.po_line_id) AS received_lines, "
    "CAST(sum(CASE WHEN rf.po_line_id IS NOT NULL AND date_diff('day', l.promised_delivery_date, rf.last_receipt_date) > 0 "
    "THEN 1 ELSE 0 END) AS BIGINT) AS delayed_lines, "
    + sql_percent(
        "sum(CASE WHEN rf.po_line_id IS NOT NULL AND date_diff('day', l.promised_delivery_date, rf.last_receipt_date) > 0 THEN 1 ELSE 0 END)",
        "count(rf.po_line_id)",
    )
    + " AS delayed_share_pct, CAST(coalesce(sum(rf.qr), 0) AS BIGINT) AS qty_received_total, "
    "CAST(coalesce(sum(rf.qj), 0) AS BIGINT) AS qty_rejected_total, "
    + sql_percent("coalesce(sum(rf.qj), 0)", "coalesce(sum(rf.qr), 0)")
    + " AS reject_share_pct FROM kept_lines AS l LEFT JOIN rf ON rf.po_line_id = l.po_line_id "
    "LEFT JOIN kept_suppliers AS s ON s.supplier_id = l.supplier_id WHERE l.supplier_id IS NOT NULL "
    "GROUP BY l.supplier_id, s.supplier_name",
    _RF,
    **_reads("supplier_scorecard"),
)

OTIF_BY_SUPPLIER_SQL = with_cleansed(
    "SELECT d.supplier_id, count(*) AS due_lines, "
    "CAST(sum(CASE WHEN coalesce(ot.q, 0) >= d.qty_ordered THEN 1 ELSE 0 END) AS BIGINT) AS otif_lines, "
    + sql_percent("sum(CASE WHEN coalesce(ot.q, 0) >= d.qty_ordered THEN 1 ELSE 0 END)", "count(*)")
    + " AS otif_pct FROM due AS d LEFT JOIN ot ON ot.po_line_id = d.po_line_id GROUP BY d.supplier_id",
    "due AS (SELECT po_line_id, supplier_id, qty_ordered, promised_delivery_date FROM kept_lines WHERE supplier_id IS NOT NULL "
    f"AND {_NOT_CANCELLED} AND promised_delivery_date IS NOT NULL AND promised_delivery_date <= {_D})",
    "ot AS (SELECT d.po_line_id, sum(r.qty_received) AS q FROM due AS d JOIN kept_receipts AS r ON r.po_line_id = d.po_line_id "
    "WHERE r.receipt_date <= d.promised_delivery_date GROUP BY d.po_line_id)",
    **_reads("otif_by_supplier"),
)

MONTHLY_SUPPLIER_DELAY_SQL = _rl(
    "SELECT supplier_id, strftime(po_date, '%Y-%m') AS month, count(*) AS lines_total, "
    f"CAST({_DELAYED} AS BIGINT) AS lines_delayed, " + sql_percent(_DELAYED, "count(*)") + " AS delayed_share_pct, "
    "max(delay_days) AS max_delay_days FROM rl GROUP BY supplier_id, strftime(po_date, '%Y-%m')",
    **_reads("monthly_supplier_delay"),
)

TOP_LATE_SUPPLIERS_SQL = _rl(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY delayed_share_pct DESC, lines_delayed DESC, supplier_id ASC) AS INTEGER) "
    "AS late_rank, supplier_id, lines_total, lines_delayed, delayed_share_pct FROM agg) WHERE late_rank <= 10",
    f"agg AS (SELECT supplier_id, count(*) AS lines_total, CAST({_DELAYED} AS BIGINT) AS lines_delayed, "
    + sql_percent(_DELAYED, "count(*)")
    + " AS delayed_share_pct FROM rl WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) >= 20)",
    **_reads("top_late_suppliers"),
)

DELAY_HISTOGRAM_SQL = _rl(
    "SELECT bucket, count(*) AS lines, " + sql_percent("count(*)", "sum(count(*)) OVER ()") + " AS share_pct FROM ("
    "SELECT CASE WHEN delay_days <= 0 THEN '0' WHEN delay_days <= 3 THEN '1-3' WHEN delay_days <= 7 THEN '4-7' "
    "WHEN delay_days <= 14 THEN '8-14' WHEN delay_days <= 30 THEN '15-30' ELSE '31+' END AS bucket FROM rl) GROUP BY bucket",
    **_reads("delay_histogram"),
)

EXACT_DELAY_PERCENTILES_SQL = _rl(
    "SELECT supplier_id, CAST(max(n) AS BIGINT) AS lines, "
    "CAST(max(CASE WHEN rn = (n + 1) // 2 THEN delay_days END) AS INTEGER) AS delay_p50, "
    "CAST(max(CASE WHEN rn = (9 * n + 9) // 10 THEN delay_days END) AS INTEGER) AS delay_p90 FROM ranked GROUP BY supplier_id",
    "ranked AS (SELECT supplier_id, delay_days, row_number() OVER (PARTITION BY supplier_id ORDER BY delay_days) AS rn, "
    "count(*) OVER (PARTITION BY supplier_id) AS n FROM rl)",
    **_reads("exact_delay_percentiles"),
)

LEAD_TIME_VS_AGREED_SQL = _rl(
    "SELECT rl.supplier_id, count(*) AS lines, "
    + sql_round_ratio("sum(date_diff('day', rl.po_date, rl.last_receipt_date))", "count(*)")
    + " AS avg_actual_days, "
    + sql_round_ratio("sum(c.agreed_lead_time_days)", "count(*)")
    + " AS avg_agreed_days, CAST(sum(CASE WHEN date_diff('day', rl.po_date, rl.last_receipt_date) > c.agreed_lead_time_days "
    "THEN 1 ELSE 0 END) AS BIGINT) AS lines_over_agreed FROM rl JOIN kept_contracts AS c ON c.contract_id = rl.contract_id "
    "WHERE c.agreed_lead_time_days IS NOT NULL GROUP BY rl.supplier_id",
    **_reads("lead_time_vs_agreed"),
)

OPEN_OVERDUE_LINES_SQL = with_cleansed(
    "SELECT l.po_line_id, l.supplier_id, l.promised_delivery_date, l.qty_ordered, CAST(coalesce(rf.qr, 0) AS BIGINT) AS qty_received, "
    f"CAST(date_diff('day', l.promised_delivery_date, {_D}) AS INTEGER) AS days_overdue FROM kept_lines AS l "
    f"LEFT JOIN rf ON rf.po_line_id = l.po_line_id WHERE {_NOT_CANCELLED.replace('po_status', 'l.po_status')} "
    f"AND l.promised_delivery_date < {_D} AND coalesce(rf.qr, 0) < l.qty_ordered",
    _RF,
    **_reads("open_overdue_lines"),
)

DELIVERY_BALANCE_SQL = with_cleansed(
    "SELECT l.po_line_id, l.qty_ordered, rf.receipts, rf.qr AS qty_received, rf.qa AS qty_accepted, "
    "CASE WHEN rf.qr < l.qty_ordered THEN 'short' WHEN rf.qr = l.qty_ordered THEN 'full' WHEN rf.qr > l.qty_ordered THEN 'over' END "
    "AS balance FROM kept_lines AS l JOIN rf ON rf.po_line_id = l.po_line_id",
    _RF,
    **_reads("delivery_balance"),
)

SPLIT_DELIVERIES_SQL = _rl(
    "SELECT supplier_id, count(*) AS received_lines, CAST(sum(CASE WHEN receipts >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS split_lines, "
    + sql_percent("sum(CASE WHEN receipts >= 2 THEN 1 ELSE 0 END)", "count(*)")
    + " AS split_share_pct FROM rl GROUP BY supplier_id",
    **_reads("split_deliveries"),
)

RECEIPT_GAPS_SQL = with_cleansed(
    "SELECT receipt_id, po_line_id, CAST(row_number() OVER w AS INTEGER) AS receipt_seq, "
    "CAST(date_diff('day', lag(receipt_date) OVER w, receipt_date) AS INTEGER) AS days_since_previous "
    "FROM kept_receipts WHERE po_line_id IS NOT NULL WINDOW w AS (PARTITION BY po_line_id ORDER BY receipt_date, receipt_id)",
    **_reads("receipt_gaps"),
)

MONTHLY_CONTRACT_SHARE_SQL = with_cleansed(
    "SELECT strftime(po_date, '%Y-%m') AS month, contract_flag, sum(amount) AS amount_total, "
    + sql_percent("sum(amount)", "sum(sum(amount)) OVER (PARTITION BY strftime(po_date, '%Y-%m'))", num_scale=2, den_scale=2)
    + " AS share_pct FROM kept_lines GROUP BY strftime(po_date, '%Y-%m'), contract_flag",
    **_reads("monthly_contract_share"),
)

CATEGORY_FLAG_SPEND_SQL = with_cleansed(
    "SELECT category, sum(CASE WHEN contract_flag = 'in_contract' THEN amount ELSE 0 END) AS amount_in_contract, "
    "sum(CASE WHEN contract_flag = 'expired' THEN amount ELSE 0 END) AS amount_expired, "
    "sum(CASE WHEN contract_flag = 'no_contract' THEN amount ELSE 0 END) AS amount_no_contract, "
    "sum(amount) AS amount_total FROM kept_lines GROUP BY category",
    **_reads("category_flag_spend"),
)

SPEND_CUBE_SQL = with_cleansed(
    "SELECT dept_id, category, contract_flag, CAST(grouping(dept_id, category, contract_flag) AS INTEGER) AS grouping_id, "
    "count(*) AS lines, sum(amount) AS amount_total FROM kept_lines GROUP BY CUBE (dept_id, category, contract_flag)",
    **_reads("spend_cube"),
)

BUYER_OFF_CONTRACT_SQL = with_cleansed(
    f"SELECT buyer, {_OFF} AS amount_no_contract, sum(amount) AS amount_total, "
    + sql_percent(_OFF, "sum(amount)", num_scale=2, den_scale=2)
    + f" AS no_contract_share_pct FROM kept_lines GROUP BY buyer HAVING {_OFF} > 0",
    **_reads("buyer_off_contract"),
)

DEPT_TOP_SUPPLIERS_SQL = with_cleansed(
    "SELECT * FROM (SELECT dept_id, supplier_id, amount_total, "
    "CAST(rank() OVER (PARTITION BY dept_id ORDER BY amount_total DESC) AS INTEGER) AS spend_rank FROM ("
    "SELECT dept_id, supplier_id, sum(amount) AS amount_total FROM kept_lines WHERE dept_id IS NOT NULL AND supplier_id IS NOT NULL "
    "GROUP BY dept_id, supplier_id)) WHERE spend_rank <= 5",
    **_reads("dept_top_suppliers"),
)

SPEND_BY_CONTRACT_CURRENCY_SQL = with_cleansed(
    "SELECT c.currency, count(*) AS lines, sum(l.amount) AS amount_total FROM kept_lines AS l "
    "LEFT JOIN kept_contracts AS c ON c.contract_id = l.contract_id GROUP BY c.currency",
    **_reads("spend_by_contract_currency"),
)

SUPPLIER_ABC_CLASS_SQL = with_cleansed(
    "SELECT supplier_id, amount_total, CAST(spend_rank AS BIGINT) AS spend_rank, "
    + sql_percent("cum", "total", num_scale=2, den_scale=2)
    + " AS cumulative_share_pct, CASE WHEN (cum - amount_total) * 100 < total * 80 THEN 'A' "
    "WHEN (cum - amount_total) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class FROM ("
    "SELECT supplier_id, amount_total, row_number() OVER (ORDER BY amount_total DESC, supplier_id) AS spend_rank, "
    "sum(amount_total) OVER (ORDER BY amount_total DESC, supplier_id ROWS UNBOUNDED PRECEDING) AS cum, "
    "sum(amount_total) OVER () AS total FROM (SELECT supplier_id, sum(amount) AS amount_total FROM kept_lines "
    "WHERE supplier_id IS NOT NULL GROUP BY supplier_id))",
    **_reads("supplier_abc_class"),
)

ITEM_PRICE_STATS_SQL = with_cleansed(
    "SELECT item_id, supplier_id, count(*) AS lines, CAST(sum(qty_ordered) AS BIGINT) AS qty_total, "
    "min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price, "
    + sql_round_ratio("sum(unit_price)", "count(*)", num_scale=2)
    + " AS avg_unit_price FROM kept_lines GROUP BY item_id, supplier_id",
    **_reads("item_price_stats"),
)

PRICE_OUTLIERS_SQL = with_cleansed(
    "SELECT l.po_line_id, l.item_id, l.supplier_id, l.unit_price, CAST(m.median_price AS DECIMAL(18,2)) AS median_price, "
    + sql_round_ratio("l.unit_price", "m.median_price", num_scale=2, den_scale=2)
    + " AS price_ratio FROM kept_lines AS l JOIN med AS m ON m.item_id = l.item_id WHERE l.unit_price > 3 * m.median_price",
    "ranked AS (SELECT item_id, unit_price, row_number() OVER (PARTITION BY item_id ORDER BY unit_price) AS rn, "
    "count(*) OVER (PARTITION BY item_id) AS n FROM kept_lines WHERE item_id IS NOT NULL)",
    "med AS (SELECT item_id, max(CASE WHEN rn = (n + 1) // 2 THEN unit_price END) AS median_price FROM ranked GROUP BY item_id)",
    **_reads("price_outliers"),
)

BLOCKED_SUPPLIER_SPEND_SQL = with_cleansed(
    "SELECT supplier_id, count(*) AS lines, sum(amount) AS amount_total, max(po_date) AS last_po_date FROM kept_lines "
    f"WHERE supplier_id IN (SELECT supplier_id FROM kept_suppliers WHERE status = '{BLOCKED_SUPPLIER_STATUS}') GROUP BY supplier_id",
    **_reads("blocked_supplier_spend"),
)

CONTRACT_EXPIRY_WATCH_SQL = with_cleansed(
    f"SELECT c.contract_id, c.supplier_id, c.end_date, CAST(date_diff('day', {_D}, c.end_date) AS INTEGER) AS days_left, "
    "CAST(coalesce((SELECT sum(l.amount) FROM kept_lines AS l WHERE l.contract_id = c.contract_id "
    f"AND l.po_date BETWEEN DATE '{(AS_OF - dt.timedelta(days=89)).isoformat()}' AND {_D}), 0) AS DECIMAL(28,2)) AS amount_last_90d "
    f"FROM kept_contracts AS c WHERE c.status = '{ACTIVE_CONTRACT_STATUS}' "
    f"AND c.end_date BETWEEN {_D} AND DATE '{(AS_OF + dt.timedelta(days=30)).isoformat()}'",
    **_reads("contract_expiry_watch"),
)

CONTRACT_UTILIZATION_SQL = with_cleansed(
    "SELECT c.contract_id, count(*) AS lines, CAST(sum(l.amount) AS DECIMAL(28,2)) AS amount_total, "
    "min(l.po_date) AS first_po_date, max(l.po_date) AS last_po_date, "
    "CAST(sum(CASE WHEN l.po_date < c.start_date OR l.po_date > c.end_date THEN l.amount ELSE 0 END) AS DECIMAL(28,2)) "
    "AS amount_outside FROM kept_lines AS l JOIN kept_contracts AS c ON c.contract_id = l.contract_id GROUP BY c.contract_id",
    **_reads("contract_utilization"),
)

REJECT_REASON_PARETO_SQL = with_cleansed(
    "SELECT reason, q AS qty_rejected_total, " + sql_percent("q", "total") + " AS share_pct, CAST(rk AS INTEGER) AS reason_rank, "
    + sql_percent("cum", "total")
    + " AS cumulative_share_pct FROM (SELECT reason, q, row_number() OVER (ORDER BY q DESC, reason) AS rk, "
    "sum(q) OVER (ORDER BY q DESC, reason ROWS UNBOUNDED PRECEDING) AS cum, sum(q) OVER () AS total FROM ("
    "SELECT COALESCE(reject_reason, 'НЕ УКАЗАНО') AS reason, CAST(sum(qty_rejected) AS BIGINT) AS q FROM kept_receipts "
    "WHERE qty_rejected > 0 GROUP BY COALESCE(reject_reason, 'НЕ УКАЗАНО')))",
    **_reads("reject_reason_pareto"),
)

QUALITY_TREND_MONTHLY_SQL = with_cleansed(
    "SELECT l.category, strftime(r.receipt_date, '%Y-%m') AS month, CAST(sum(r.qty_received) AS BIGINT) AS qty_received_total, "
    "CAST(sum(r.qty_rejected) AS BIGINT) AS qty_rejected_total, "
    + sql_percent("sum(r.qty_rejected)", "sum(r.qty_received)")
    + " AS reject_share_pct FROM kept_receipts AS r JOIN kept_lines AS l ON l.po_line_id = r.po_line_id "
    "GROUP BY l.category, strftime(r.receipt_date, '%Y-%m')",
    **_reads("quality_trend_monthly"),
)

WAREHOUSE_WEEKLY_RECEIPTS_SQL = with_cleansed(
    "SELECT warehouse, CAST(date_trunc('week', receipt_date) AS DATE) AS week_start, count(*) AS receipts, "
    "CAST(sum(qty_received) AS BIGINT) AS qty_received_total FROM kept_receipts GROUP BY warehouse, date_trunc('week', receipt_date)",
    **_reads("warehouse_weekly_receipts"),
)


# Further checks and trends.


def receipts_before_order(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts dated on or before their line's order date: a goods receipt
    cannot precede the order, so these point at wrong dates or wrong line
    references."""
    r = receipts.where(F.col("po_line_id").isNotNull()).select("receipt_id", "po_line_id", "receipt_date")
    joined = r.join(lines.select("po_line_id", "supplier_id", "po_date"), "po_line_id")
    return joined.where(F.col("receipt_date") <= F.col("po_date")).select(
        "receipt_id", "po_line_id", "supplier_id", "po_date", "receipt_date", F.datediff("po_date", "receipt_date").alias("days_early")
    )


def receipts_before_order_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "receipts_before_order")
    return receipts_before_order(lines, receipts)


def supplier_price_drift(lines: DataFrame) -> DataFrame:
    """Mean unit price per item, supplier and order month, with the change
    against the same pair's previous month that has orders.  The window per
    (item, supplier) runs over monthly rows, at most one per month."""
    monthly = lines.where(F.col("item_id").isNotNull() & F.col("supplier_id").isNotNull()).groupBy(
        "item_id", "supplier_id", month_text(F.col("po_date")).alias("month")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("unit_price").alias("_sum_price"))
    avg = round_ratio(F.col("_sum_price"), F.col("lines"), num_scale=2)
    with_avg = monthly.select("item_id", "supplier_id", "month", "lines", avg.alias("avg_unit_price"))
    w = Window.partitionBy("item_id", "supplier_id").orderBy("month")
    prev = F.lag("avg_unit_price").over(w)
    return with_avg.select(
        "item_id",
        "supplier_id",
        "month",
        "lines",
        "avg_unit_price",
        prev.alias("prev_avg_unit_price"),
        percent(F.col("avg_unit_price") - prev, prev, num_scale=2, den_scale=2).alias("change_pct"),
    )


def supplier_price_drift_job(spark, tables_dir):
    return supplier_price_drift(kept_lines(_staged(spark, tables_dir), columns=READS["supplier_price_drift"][0]))


RECEIPTS_BEFORE_ORDER_SQL = with_cleansed(
    "SELECT r.receipt_id, r.po_line_id, l.supplier_id, l.po_date, r.receipt_date, "
    "CAST(date_diff('day', r.receipt_date, l.po_date) AS INTEGER) AS days_early FROM kept_receipts AS r "
    "JOIN kept_lines AS l ON l.po_line_id = r.po_line_id WHERE r.receipt_date <= l.po_date",
    **_reads("receipts_before_order"),
)

_AVG_PRICE = sql_round_ratio("sum(unit_price)", "count(*)", num_scale=2)
SUPPLIER_PRICE_DRIFT_SQL = with_cleansed(
    "SELECT item_id, supplier_id, month, lines, avg_unit_price, prev AS prev_avg_unit_price, "
    + sql_percent("avg_unit_price - prev", "prev", num_scale=2, den_scale=2)
    + " AS change_pct FROM (SELECT *, lag(avg_unit_price) OVER (PARTITION BY item_id, supplier_id ORDER BY month) AS prev FROM ("
    f"SELECT item_id, supplier_id, strftime(po_date, '%Y-%m') AS month, count(*) AS lines, {_AVG_PRICE} AS avg_unit_price "
    "FROM kept_lines WHERE item_id IS NOT NULL AND supplier_id IS NOT NULL GROUP BY item_id, supplier_id, strftime(po_date, '%Y-%m')))",
    **_reads("supplier_price_drift"),
)


def receipt_reason_by_warehouse(receipts: DataFrame) -> DataFrame:
    """Rejected quantity per receiving warehouse and reject reason, with the
    reason's share of the warehouse's rejects: tells damage on the receiving
    side from defects of a supplier's goods.  Receipts with something
    rejected only."""
    rejected = receipts.where(F.col("qty_rejected") > 0)
    per = rejected.groupBy("warehouse", reason_label(F.col("reject_reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("qty_rejected").cast("bigint").alias("qty_rejected_total")
    )
    warehouse_total = F.sum("qty_rejected_total").over(Window.partitionBy("warehouse"))
    return per.select("warehouse", "reason", "receipts", "qty_rejected_total", percent(F.col("qty_rejected_total"), warehouse_total).alias("share_pct"))


def receipt_reason_by_warehouse_job(spark, tables_dir):
    return receipt_reason_by_warehouse(cleanse_receipts(_staged(spark, tables_dir).receipts_qc, columns=READS["receipt_reason_by_warehouse"][1]))


def buyer_lead_time(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Promised lead (order to promised date) against the contract's agreed
    lead, per buyer and category, over lines bought under a contract with an
    agreed lead: shows who accepts promises longer than agreed.  Lines are
    counted per (contract, buyer, category, promised lead) before the
    contract join."""
    per = (
        lines.where(F.col("contract_id").isNotNull() & F.col("promised_delivery_date").isNotNull())
        .groupBy("contract_id", "buyer", "category", F.datediff("promised_delivery_date", "po_date").alias("_lead"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    agreed = contracts.where(F.col("agreed_lead_time_days").isNotNull()).select("contract_id", "agreed_lead_time_days")
    paired = per.join(agreed, "contract_id")
    agg = paired.groupBy("buyer", "category").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum(F.col("_lead") * F.col("_n")).cast("bigint").alias("_sl"),
        F.sum(F.col("agreed_lead_time_days") * F.col("_n")).cast("bigint").alias("_sa"),
        F.sum(F.when(F.col("_lead") > F.col("agreed_lead_time_days"), F.col("_n")).otherwise(0)).cast("bigint").alias("lines_over_agreed"),
    )
    return agg.select(
        "buyer",
        "category",
        "lines",
        round_ratio(F.col("_sl"), F.col("lines")).alias("avg_promised_lead_days"),
        round_ratio(F.col("_sa"), F.col("lines")).alias("avg_agreed_lead_days"),
        "lines_over_agreed",
        percent(F.col("lines_over_agreed"), F.col("lines")).alias("over_agreed_share_pct"),
    )


def buyer_lead_time_job(spark, tables_dir):
    s = _staged(spark, tables_dir)
    return buyer_lead_time(kept_lines(s, columns=READS["buyer_lead_time"][0]), cleanse_contracts(s.contracts))


def supplier_concentration(lines: DataFrame) -> DataFrame:
    """Supplier concentration of spend per purchase category: the number of
    suppliers, the largest supplier's share and the Herfindahl-Hirschman
    index (sum of squared percentage shares, 10000 for a single supplier).
    Spend is summed per (category, supplier) first, so the category step
    sees one row per supplier."""
    spend = (
        lines.where(F.col("supplier_id").isNotNull() & (F.col("amount") > 0))
        .groupBy("category", "supplier_id")
        .agg(F.sum("amount").alias("_spend"))
    )
    one = F.col("_spend").cast("double")
    agg = spend.groupBy("category").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.sum("_spend").alias("amount_total"),
        F.max("_spend").alias("_top"),
        F.sum(one * one).alias("_squares"),
    )
    total = F.col("amount_total").cast("double")
    return agg.select(
        "category",
        "suppliers",
        "amount_total",
        percent(F.col("_top"), F.col("amount_total"), num_scale=2, den_scale=2).alias("top_supplier_share_pct"),
        F.round(F.col("_squares") * 10000.0 / (total * total), 2).alias("hhi"),
    )


def supplier_concentration_job(spark, tables_dir):
    return supplier_concentration(kept_lines(_staged(spark, tables_dir), columns=READS["supplier_concentration"][0]))


RECEIPT_REASON_BY_WAREHOUSE_SQL = with_cleansed(
    "SELECT warehouse, reason, receipts, qty_rejected_total, "
    + sql_percent("qty_rejected_total", "sum(qty_rejected_total) OVER (PARTITION BY warehouse)")
    + " AS share_pct FROM (SELECT warehouse, COALESCE(reject_reason, 'НЕ УКАЗАНО') AS reason, count(*) AS receipts, "
    "CAST(sum(qty_rejected) AS BIGINT) AS qty_rejected_total FROM kept_receipts WHERE qty_rejected > 0 "
    "GROUP BY warehouse, COALESCE(reject_reason, 'НЕ УКАЗАНО'))",
    **_reads("receipt_reason_by_warehouse"),
)

_LEAD = "date_diff('day', l.po_date, l.promised_delivery_date)"
_OVER = f"sum(CASE WHEN {_LEAD} > c.agreed_lead_time_days THEN 1 ELSE 0 END)"
BUYER_LEAD_TIME_SQL = with_cleansed(
    "SELECT l.buyer, l.category, count(*) AS lines, "
    + sql_round_ratio(f"sum({_LEAD})", "count(*)")
    + " AS avg_promised_lead_days, "
    + sql_round_ratio("sum(c.agreed_lead_time_days)", "count(*)")
    + f" AS avg_agreed_lead_days, CAST({_OVER} AS BIGINT) AS lines_over_agreed, "
    + sql_percent(_OVER, "count(*)")
    + " AS over_agreed_share_pct FROM kept_lines AS l JOIN kept_contracts AS c ON c.contract_id = l.contract_id "
    "WHERE l.promised_delivery_date IS NOT NULL AND c.agreed_lead_time_days IS NOT NULL GROUP BY l.buyer, l.category",
    **_reads("buyer_lead_time"),
)

SUPPLIER_CONCENTRATION_SQL = with_cleansed(
    "SELECT category, count(*) AS suppliers, max(total) AS amount_total, "
    + sql_percent("max(spend)", "max(total)", num_scale=2, den_scale=2)
    + " AS top_supplier_share_pct, round(sum((CAST(spend AS DOUBLE) * 100.0 / CAST(total AS DOUBLE)) ^ 2), 2) AS hhi FROM ("
    "SELECT category, spend, sum(spend) OVER (PARTITION BY category) AS total FROM (SELECT category, supplier_id, sum(amount) AS spend "
    "FROM kept_lines WHERE supplier_id IS NOT NULL AND amount > 0 GROUP BY category, supplier_id)) GROUP BY category",
    **_reads("supplier_concentration"),
)


def supplier_scorecard_monthly(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """The supplier scorecard as a monthly series by order month: lines,
    spend, off-contract share, received and late lines and reject share per
    supplier and month, to follow a supplier's behaviour over time."""
    facts = receipt_facts_per_line(receipts)
    per_line = (
        lines.where(F.col("supplier_id").isNotNull())
        .select("po_line_id", "supplier_id", "po_date", "amount", "contract_flag", "promised_delivery_date")
        .join(facts, "po_line_id", "left")
        .withColumn("delay_days", delay_days(F.col("last_receipt_date"), F.col("promised_delivery_date")))
    )
    received = F.col("receipts").isNotNull()
    agg = per_line.groupBy("supplier_id", month_text(F.col("po_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines_total"),
        F.sum("amount").alias("spend_total"),
        F.sum(F.when(F.col("contract_flag") == FLAG_NO_CONTRACT, F.col("amount")).otherwise(F.lit(0))).alias("_off"),
        F.sum(F.when(received, 1).otherwise(0)).cast("bigint").alias("received_lines"),
        F.sum(F.when(received & (F.col("delay_days") > 0), 1).otherwise(0)).cast("bigint").alias("delayed_lines"),
        F.coalesce(F.sum("qty_received"), F.lit(0)).cast("bigint").alias("qty_received_total"),
        F.coalesce(F.sum("qty_rejected"), F.lit(0)).cast("bigint").alias("qty_rejected_total"),
    )
    return agg.select(
        "supplier_id",
        "month",
        "lines_total",
        "spend_total",
        percent(F.col("_off"), F.col("spend_total"), num_scale=2, den_scale=2).alias("no_contract_share_pct"),
        "received_lines",
        "delayed_lines",
        percent(F.col("delayed_lines"), F.col("received_lines")).alias("delayed_share_pct"),
        percent(F.col("qty_rejected_total"), F.col("qty_received_total")).alias("reject_share_pct"),
    )


def supplier_scorecard_monthly_job(spark, tables_dir):
    lines, receipts, _ = _lines_receipts(spark, tables_dir, "supplier_scorecard_monthly")
    return supplier_scorecard_monthly(lines, receipts)


_LATE_RECEIVED = "sum(CASE WHEN rf.po_line_id IS NOT NULL AND date_diff('day', l.promised_delivery_date, rf.last_receipt_date) > 0 THEN 1 ELSE 0 END)"
SUPPLIER_SCORECARD_MONTHLY_SQL = with_cleansed(
    "SELECT l.supplier_id, strftime(l.po_date, '%Y-%m') AS month, count(*) AS lines_total, sum(l.amount) AS spend_total, "
    + sql_percent("sum(CASE WHEN l.contract_flag = 'no_contract' THEN l.amount ELSE 0 END)", "sum(l.amount)", num_scale=2, den_scale=2)
    + f" AS no_contract_share_pct, count(rf.po_line_id) AS received_lines, CAST({_LATE_RECEIVED} AS BIGINT) AS delayed_lines, "
    + sql_percent(_LATE_RECEIVED, "count(rf.po_line_id)")
    + " AS delayed_share_pct, "
    + sql_percent("coalesce(sum(rf.qj), 0)", "coalesce(sum(rf.qr), 0)")
    + " AS reject_share_pct FROM kept_lines AS l LEFT JOIN rf ON rf.po_line_id = l.po_line_id "
    "WHERE l.supplier_id IS NOT NULL GROUP BY l.supplier_id, strftime(l.po_date, '%Y-%m')",
    _RF,
    **_reads("supplier_scorecard_monthly"),
)


def contract_renewal_gap(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Spend placed with a supplier while none of its contracts was valid,
    between the end of its coverage so far and the start of its next
    contract: purchases that fell outside coverage during renewals.

    Gaps come from a window over each supplier's contracts (a few rows per
    supplier).  Lines are summed per (supplier, order date) before the range
    test, so the join sees at most one row per supplier and day.
    """
    c = contracts.where(F.col("supplier_id").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    before = Window.partitionBy("supplier_id").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    covered_until = F.max("end_date").over(before)
    gaps = (
        c.select("supplier_id", F.date_add(covered_until, 1).alias("gap_start"), F.date_sub(F.col("start_date"), 1).alias("gap_end"))
        .where(F.col("gap_start").isNotNull() & (F.col("gap_start") <= F.col("gap_end")))
        .distinct()
    )
    per_day = (
        lines.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id", "po_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    )
    inside = per_day.join(gaps, "supplier_id").where(F.col("po_date").between(F.col("gap_start"), F.col("gap_end")))
    return inside.groupBy("supplier_id", "gap_start", "gap_end").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.sum("_s").cast("decimal(28,2)").alias("amount_total")
    ).select(
        "supplier_id",
        "gap_start",
        "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).alias("gap_days"),
        "lines",
        "amount_total",
    )


def contract_renewal_gap_job(spark, tables_dir):
    s = _staged(spark, tables_dir)
    return contract_renewal_gap(kept_lines(s, columns=READS["contract_renewal_gap"][0]), cleanse_contracts(s.contracts))


CONTRACT_RENEWAL_GAP_SQL = with_cleansed(
    "SELECT g.supplier_id, g.gap_start, g.gap_end, CAST(g.gap_end - g.gap_start + 1 AS INTEGER) AS gap_days, count(*) AS lines, "
    "CAST(sum(l.amount) AS DECIMAL(28,2)) AS amount_total FROM gaps AS g JOIN kept_lines AS l ON l.supplier_id = g.supplier_id "
    "AND l.po_date BETWEEN g.gap_start AND g.gap_end GROUP BY g.supplier_id, g.gap_start, g.gap_end",
    "gaps AS (SELECT DISTINCT supplier_id, CAST(covered + 1 AS DATE) AS gap_start, CAST(start_date - 1 AS DATE) AS gap_end FROM ("
    "SELECT supplier_id, start_date, max(end_date) OVER (PARTITION BY supplier_id ORDER BY start_date, end_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM kept_contracts WHERE supplier_id IS NOT NULL "
    "AND start_date IS NOT NULL AND end_date IS NOT NULL) WHERE covered IS NOT NULL AND covered + 1 <= start_date - 1)",
    **_reads("contract_renewal_gap"),
)


def contract_category_mismatch(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Spend under a contract on lines whose purchase category differs from
    the contract's category, per contract and line category, with its share
    of all spend under that contract: purchases booked against a contract
    that does not cover them.

    Lines are summed per (contract, line category) before the join, so the
    join and the per-contract window see at most one row per category of a
    contract, however many lines a busy contract carries.
    """
    per_category = (
        lines.where(F.col("contract_id").isNotNull())
        .groupBy("contract_id", F.col("category").alias("line_category"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    )
    terms = contracts.where(F.col("category").isNotNull()).select(
        "contract_id", "supplier_id", F.col("category").alias("contract_category")
    )
    joined = per_category.join(terms, "contract_id").withColumn("_total", F.sum("_s").over(Window.partitionBy("contract_id")))
    outside = joined.where(F.col("line_category").isNotNull() & (F.col("line_category") != F.col("contract_category")))
    return outside.select(
        "contract_id",
        "supplier_id",
        "contract_category",
        "line_category",
        F.col("_n").cast("bigint").alias("lines"),
        F.col("_s").cast("decimal(28,2)").alias("amount_total"),
        percent(F.col("_s"), F.col("_total"), num_scale=2, den_scale=2).alias("share_pct"),
    )


def contract_category_mismatch_job(spark, tables_dir):
    s = _staged(spark, tables_dir)
    return contract_category_mismatch(kept_lines(s, columns=READS["contract_category_mismatch"][0]), cleanse_contracts(s.contracts))


CONTRACT_CATEGORY_MISMATCH_SQL = with_cleansed(
    "SELECT contract_id, supplier_id, contract_category, line_category, lines, CAST(s AS DECIMAL(28,2)) AS amount_total, "
    + sql_percent("s", "total", num_scale=2, den_scale=2)
    + " AS share_pct FROM (SELECT l.contract_id, c.supplier_id, c.category AS contract_category, l.category AS line_category, "
    "count(*) AS lines, sum(l.amount) AS s, sum(sum(l.amount)) OVER (PARTITION BY l.contract_id) AS total "
    "FROM kept_lines AS l JOIN kept_contracts AS c ON c.contract_id = l.contract_id WHERE c.category IS NOT NULL "
    "GROUP BY l.contract_id, c.supplier_id, c.category, l.category) "
    "WHERE line_category IS NOT NULL AND line_category <> contract_category",
    **_reads("contract_category_mismatch"),
)
