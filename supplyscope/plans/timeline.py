"""Reports that look back at what was known, open or usual on an earlier day.

None of them compares rows with each other.  Facts are first summed per supplier
and day (or month), and running sums over these few rows then give the state on
any day, however many order lines a supplier has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.ratios import percent, round_ratio, sql_percent, sql_round_ratio
from supplyscope.plans.cleanse import cleanse_receipts, kept_lines, with_cleansed
from supplyscope.plans.reports import AS_OF, not_cancelled
from supplyscope.session import stored
from supplyscope.sources.specs import CANCELLED_LINE_STATUS
from supplyscope.sources.tables import read_staged

RECORD_LINES = "po_line_id supplier_id po_date promised_delivery_date"
RECORD_RECEIPTS = "po_line_id receipt_date qty_received qty_rejected"


def supplier_record_at_order(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """For every order line, its supplier's lateness and rejects as known on the
    order date: receipts dated before it, of the supplier's other lines.

    A line counts from its first receipt on, and as late from its first receipt
    after the promised date on.  The running sums hold the line itself too if it
    was received before it was ordered, so its own part is taken off again.
    """
    known = receipts.where(F.col("po_line_id").isNotNull())
    rows = lines.where(F.col("supplier_id").isNotNull()).join(known, "po_line_id", "left")
    late = F.when(F.col("receipt_date") > F.col("promised_delivery_date"), F.col("receipt_date"))
    early = F.col("receipt_date") < F.col("po_date")
    amounts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("qty_received", "qty_rejected")}
    per_day = rows.groupBy("po_line_id", "supplier_id", "po_date", "receipt_date").agg(
        F.min(late).alias("late_date"), *[F.sum(a).alias(c) for c, a in amounts.items()]
    )
    per_day = stored(per_day, "line-receipt-days")
    per_line = per_day.groupBy("po_line_id", "supplier_id", "po_date").agg(
        F.min("receipt_date").alias("first_date"),
        F.min("late_date").alias("late_date"),
        *[F.coalesce(F.sum(F.when(early, F.col(c))), F.lit(0)).alias(f"own_{c}") for c in amounts],
    )
    nothing = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def on_day(table: DataFrame, day: str, **values) -> DataFrame:
        sums = ("lines", "delayed", "received", "rejected")
        return table.where(F.col(day).isNotNull()).select("supplier_id", F.col(day).alias("day"), *[values.get(s, nothing).alias(s) for s in sums])

    events = (
        on_day(per_line, "first_date", lines=one)
        .unionByName(on_day(per_line, "late_date", delayed=one))
        .unionByName(on_day(per_day, "receipt_date", received=F.col("qty_received"), rejected=F.col("qty_rejected")))
        .unionByName(on_day(per_line, "po_date"))
    )
    sums = events.groupBy("supplier_id", "day").agg(*[F.sum(s).alias(s) for s in ("lines", "delayed", "received", "rejected")])
    before = Window.partitionBy("supplier_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = sums.select("supplier_id", F.col("day").alias("po_date"), *[F.coalesce(F.sum(s).over(before), nothing).alias(s) for s in ("lines", "delayed", "received", "rejected")])
    own = lambda date: F.coalesce((F.col(date) < F.col("po_date")).cast("bigint"), nothing)
    found = per_line.join(record, ["supplier_id", "po_date"], "left").select(
        "po_line_id",
        "supplier_id",
        "po_date",
        F.coalesce(F.col("lines") - own("first_date"), nothing).alias("prior_lines"),
        F.coalesce(F.col("delayed") - own("late_date"), nothing).alias("prior_delayed"),
        (F.col("received") - F.col("own_qty_received")).alias("_received"),
        (F.col("rejected") - F.col("own_qty_rejected")).alias("_rejected"),
    )
    return found.select(
        "po_line_id",
        "supplier_id",
        "po_date",
        "prior_lines",
        "prior_delayed",
        percent(F.col("prior_delayed"), F.col("prior_lines")).alias("prior_delayed_share_pct"),
        percent(F.col("_rejected"), F.col("_received")).alias("prior_reject_share_pct"),
    )


def supplier_record_at_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return supplier_record_at_order(kept_lines(s, columns=RECORD_LINES), cleanse_receipts(s.receipts_qc, columns=RECORD_RECEIPTS))


OPEN_LINES = "po_line_id supplier_id po_date promised_delivery_date qty_ordered amount po_status"
OPEN_RECEIPTS = "po_line_id receipt_date qty_received"


def month_end_open_orders(lines: DataFrame, receipts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open order lines, their open value and the overdue ones among them, per
    supplier at every month end up to ``as_of``.

    A line has a row only for months in which something happens to it: its order,
    a receipt, the end of its promised time.  Each row says what changes then, and
    running sums over the months of a supplier add the changes up."""
    ordered = lines.where(not_cancelled(F.col("po_status")) & (F.col("qty_ordered") > 0) & F.col("po_date").isNotNull())
    opening = F.last_day("po_date")
    overdue = F.last_day(F.date_add("promised_delivery_date", 1))  # the first month end after the promised date
    kept = ordered.select("po_line_id", "supplier_id", "promised_delivery_date", "qty_ordered", "amount", opening.alias("opening"), overdue.alias("overdue"))
    received = receipts.where(F.col("po_line_id").isNotNull()).groupBy("po_line_id", F.last_day("receipt_date").alias("received_in")).agg(F.sum("qty_received").cast("bigint").alias("received"))
    months = F.array(F.col("opening"), F.greatest("opening", "overdue"))
    own = kept.select("*", F.explode(F.array_distinct(months)).alias("month_end"), F.lit(0).cast("bigint").alias("received"))
    arrived = kept.join(received, "po_line_id").withColumn("month_end", F.greatest("opening", "received_in")).drop("received_in")
    line = ["po_line_id", "supplier_id", "promised_delivery_date", "qty_ordered", "amount"]
    rows = own.unionByName(arrived).where(F.col("month_end") <= F.last_day(F.lit(as_of))).groupBy(*line, "month_end").agg(F.coalesce(F.sum("received"), F.lit(0)).alias("received"))
    by_month = Window.partitionBy("po_line_id").orderBy("month_end")
    left = F.col("qty_ordered") - F.sum("received").over(by_month)
    state = rows.withColumn("left", F.greatest(left, F.lit(0))).withColumn("open", (F.col("left") > 0).cast("bigint"))
    value = round_ratio(F.col("amount") * F.col("left"), F.col("qty_ordered"), num_scale=2)
    state = state.withColumn("value", F.coalesce(value, F.lit(0).cast("decimal(18,2)"))).withColumn(
        "late", F.when(F.col("promised_delivery_date") < F.col("month_end"), F.col("open")).otherwise(0)
    )
    changes = state.select("supplier_id", "month_end", *[(F.col(c) - F.coalesce(F.lag(c).over(by_month), F.lit(0))).alias(c) for c in ("open", "value", "late")])
    totals = changes.groupBy("supplier_id", "month_end").agg(*[F.sum(c).alias(c) for c in ("open", "value", "late")])
    # Months without changes keep the sums of the month before.
    by_supplier = Window.partitionBy("supplier_id").orderBy("month_end")
    following = F.coalesce(F.lead("month_end").over(by_supplier), F.lit(as_of + dt.timedelta(days=1)))
    running = totals.select("supplier_id", "month_end", following.alias("next"), *[F.sum(c).over(by_supplier).alias(c) for c in ("open", "value", "late")]).where("open > 0")
    first = F.trunc("month_end", "month")
    spread = running.withColumn("month", F.explode(F.sequence(first, F.trunc(F.date_sub("next", 1), "month"), F.expr("INTERVAL 1 MONTH"))))
    ends = spread.withColumn("month_end", F.last_day("month")).where((F.col("month_end") < F.col("next")) & (F.col("month_end") <= F.lit(as_of)))
    return ends.select(
        "month_end", "supplier_id", F.col("open").alias("open_lines"), F.col("value").cast("decimal(28,2)").alias("open_amount"), F.col("late").alias("overdue_lines")
    )


def month_end_open_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return month_end_open_orders(kept_lines(s, columns=OPEN_LINES), cleanse_receipts(s.receipts_qc, columns=OPEN_RECEIPTS))


CHANGE_RECEIPTS = "po_line_id receipt_date"


def supplier_delay_change(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """The month in which each supplier's late share changed most, and the share
    before and since.

    With n lines, d of them late, and k and j of these in earlier months, the
    month with the greatest |n*j - k*d| splits the lines best; the earliest of
    equals wins.  Suppliers whose share never changes have no row."""
    last = receipts.where(F.col("po_line_id").isNotNull()).groupBy("po_line_id").agg(F.max("receipt_date").alias("last_date"))
    received = lines.where(F.col("supplier_id").isNotNull()).join(last, "po_line_id")
    late = F.coalesce(F.col("last_date") > F.col("promised_delivery_date"), F.lit(False)).cast("bigint")
    monthly = received.groupBy("supplier_id", F.trunc("po_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("lines"), F.sum(late).alias("late"))
    whole = Window.partitionBy("supplier_id")
    before = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    split = monthly.select(
        "supplier_id", "month", F.sum("lines").over(whole).alias("n"), F.sum("late").over(whole).alias("d"), F.sum("lines").over(before).alias("k"), F.sum("late").over(before).alias("j")
    ).where(F.col("k").isNotNull())
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "ndkj"}
    change = F.abs(wide["n"] * wide["j"] - wide["k"] * wide["d"])
    best = F.max_by(F.struct("month", "n", "d", "k", "j"), F.struct(change, -F.unix_date("month")))
    found = split.where(change > 0).groupBy("supplier_id").agg(best.alias("best")).select("supplier_id", "best.*")
    return found.select(
        "supplier_id",
        F.col("month").alias("change_month"),
        F.col("k").alias("lines_before"),
        (F.col("n") - F.col("k")).alias("lines_since"),
        percent(F.col("j"), F.col("k")).alias("late_before_pct"),
        percent(F.col("d") - F.col("j"), F.col("n") - F.col("k")).alias("late_since_pct"),
    )


def supplier_delay_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return supplier_delay_change(kept_lines(s, columns=RECORD_LINES), cleanse_receipts(s.receipts_qc, columns=CHANGE_RECEIPTS))


# Reference SQL (DuckDB) over the staged tables: plain comparisons of rows.

SUPPLIER_RECORD_AT_ORDER_SQL = with_cleansed(
    "SELECT l.po_line_id, l.supplier_id, l.po_date, count(p.po_line_id) AS prior_lines, "
    "CAST(coalesce(sum(p.late), 0) AS BIGINT) AS prior_delayed, "
    + sql_percent("coalesce(sum(p.late), 0)", "count(p.po_line_id)")
    + " AS prior_delayed_share_pct, "
    + sql_percent("coalesce(sum(p.rejected), 0)", "coalesce(sum(p.received), 0)")
    + " AS prior_reject_share_pct FROM kept_lines AS l LEFT JOIN prior AS p ON p.at_line IS NOT DISTINCT FROM l.po_line_id "
    "WHERE l.supplier_id IS NOT NULL GROUP BY l.po_line_id, l.supplier_id, l.po_date",
    "prior AS (SELECT a.po_line_id AS at_line, m.po_line_id, "
    "max(CASE WHEN r.receipt_date > m.promised_delivery_date THEN 1 ELSE 0 END) AS late, "
    "sum(coalesce(r.qty_received, 0)) AS received, sum(coalesce(r.qty_rejected, 0)) AS rejected "
    "FROM kept_lines AS a JOIN kept_lines AS m ON m.supplier_id = a.supplier_id AND m.po_line_id <> a.po_line_id "
    "JOIN kept_receipts AS r ON r.po_line_id = m.po_line_id AND r.receipt_date < a.po_date GROUP BY a.po_line_id, m.po_line_id)",
    lines=RECORD_LINES,
    receipts=RECORD_RECEIPTS,
)

MONTH_END_OPEN_ORDERS_SQL = with_cleansed(
    "SELECT month_end, supplier_id, count(*) AS open_lines, CAST(sum("
    + sql_round_ratio("amount * (qty_ordered - received)", "qty_ordered", num_scale=2)
    + ") AS DECIMAL(28,2)) AS open_amount, "
    "CAST(sum(CASE WHEN promised_delivery_date < month_end THEN 1 ELSE 0 END) AS BIGINT) AS overdue_lines "
    "FROM states WHERE received < qty_ordered GROUP BY month_end, supplier_id",
    "months AS (SELECT DISTINCT last_day(CAST(d AS DATE)) AS month_end FROM (SELECT unnest(generate_series("
    f"(SELECT min(po_date) FROM kept_lines), DATE '{AS_OF}', INTERVAL 1 DAY)) AS d))",
    "states AS (SELECT m.month_end, l.supplier_id, l.po_line_id, l.amount, l.qty_ordered, l.promised_delivery_date, "
    "coalesce((SELECT sum(r.qty_received) FROM kept_receipts AS r WHERE r.po_line_id = l.po_line_id AND r.receipt_date <= m.month_end), 0) "
    f"AS received FROM months AS m JOIN kept_lines AS l ON l.po_date <= m.month_end WHERE m.month_end <= DATE '{AS_OF}' "
    f"AND l.qty_ordered > 0 AND (l.po_status IS NULL OR l.po_status <> '{CANCELLED_LINE_STATUS}'))",
    lines=OPEN_LINES,
    receipts=OPEN_RECEIPTS,
)

SUPPLIER_DELAY_CHANGE_SQL = with_cleansed(
    "SELECT supplier_id, month AS change_month, CAST(k AS BIGINT) AS lines_before, CAST(n - k AS BIGINT) AS lines_since, "
    + sql_percent("j", "k")
    + " AS late_before_pct, "
    + sql_percent("(d - j)", "(n - k)")
    + " AS late_since_pct FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY abs(n * j - k * d) DESC, month) AS place "
    "FROM splits WHERE k > 0) WHERE place = 1 AND abs(n * j - k * d) > 0",
    "judged AS (SELECT l.supplier_id, CAST(date_trunc('month', l.po_date) AS DATE) AS month, "
    "CASE WHEN max(r.receipt_date) > l.promised_delivery_date THEN 1 ELSE 0 END AS late FROM kept_lines AS l "
    "JOIN kept_receipts AS r ON r.po_line_id = l.po_line_id WHERE l.supplier_id IS NOT NULL "
    "GROUP BY l.po_line_id, l.supplier_id, l.po_date, l.promised_delivery_date)",
    "splits AS (SELECT m.supplier_id, m.month, count(*) AS n, sum(a.late) AS d, count(*) FILTER (a.month < m.month) AS k, "
    "coalesce(sum(a.late) FILTER (a.month < m.month), 0) AS j FROM (SELECT DISTINCT supplier_id, month FROM judged) AS m "
    "JOIN judged AS a ON a.supplier_id = m.supplier_id GROUP BY m.supplier_id, m.month)",
    lines=RECORD_LINES,
    receipts=CHANGE_RECEIPTS,
)
