"""The six report marts.

1. Which suppliers deliver late most often, and by how many days?
   (:func:`supplier_delay`)
2. Which suppliers have the highest reject rate, and for what reasons?
   (:func:`supplier_rejects`, :func:`supplier_reject_reasons`)
3. How does spend split by contract coverage, and who buys off contract?
   (:func:`contract_share`, :func:`no_contract_suppliers`,
   :func:`no_contract_depts`)

Plan shape: receipts are reduced to one row per order line (or per line and
reason) before they meet the lines, so the fact-to-fact join shuffles both
sides once on ``po_line_id`` and the aggregate output keeps that partitioning.
Supplier and department names are looked up after aggregating, on one row per
group, which is valid because cleansed dimension keys are unique.  Every mart
is returned sorted by its report order with the group key as the final tie
break.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.domain import delay_days
from supplyscope.functions.ratios import percent, round_ratio, sql_percent, sql_round_ratio
from supplyscope.operators.relational import last_receipt_per_line, lookup, share_of_total
from supplyscope.plans.cleanse import cleanse_departments, cleanse_receipts, cleanse_suppliers, kept_lines, line_rows, with_cleansed
from supplyscope.sources.specs import FLAG_NO_CONTRACT, UNSPECIFIED_REASON
from supplyscope.sources.tables import Staged, persist, read_staged


#: The row order of each stored mart: columns from high to low, then from low to high; nulls come first.
REPORT_ORDER = {
    "supplier_delay": (["delayed_share_pct", "avg_delay_days"], ["supplier_id"]),
    "supplier_rejects": (["reject_share_pct", "qty_received_total"], ["supplier_id"]),
    "supplier_reject_reasons": (["qty_rejected_total"], ["supplier_id", "reject_reason"]),
    "contract_share": ([], ["contract_flag"]),
    "no_contract_suppliers": (["no_contract_share_pct", "amount_no_contract"], ["supplier_id"]),
    "no_contract_depts": (["no_contract_share_pct", "amount_no_contract"], ["dept_id"]),
}


#: The columns that the two fact tables are made of.
FACT_LINES = "po_line_id supplier_id promised_delivery_date"
FACT_RECEIPTS = "po_line_id receipt_date qty_received qty_rejected reject_reason"
SPEND_LINES = "supplier_id dept_id contract_flag amount"


def in_report_order(mart: DataFrame, name: str) -> DataFrame:
    """The mart sorted as it is stored and read: many tasks write it, each a range
    of the order, and a reader sorts the ranges into one again."""
    down, up = REPORT_ORDER[name]
    return mart.orderBy(*[F.col(c).desc_nulls_first() for c in down], *[F.col(c).asc_nulls_first() for c in up])


def store_mart(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    """The mart written as a table and read back in its order."""
    return in_report_order(persist(spark, "dm", name, mart), name)


def line_last_receipt(receipts: DataFrame) -> DataFrame:
    """Greatest receipt date per order line; NULL line ids never join, so
    they are dropped before the shuffle."""
    return (
        receipts.where(F.col("po_line_id").isNotNull())
        .groupBy("po_line_id")
        .agg(F.max("receipt_date").alias("last_receipt_date"))
    )


def line_delays(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each received line row with its last receipt date and days late.

    Days late are measured from the promised date to the line's last
    receipt, floored at 0, and 0 when the promised date is missing.
    """
    last = line_last_receipt(receipts)
    return lines.select("po_line_id", "supplier_id", "promised_delivery_date").join(last, "po_line_id", "inner").select(
        "po_line_id",
        "supplier_id",
        "promised_delivery_date",
        "last_receipt_date",
        delay_days(F.col("last_receipt_date"), F.col("promised_delivery_date")).alias("delay_days"),
    )


def reason_label(col: Column) -> Column:
    """The cleaned reject reason, or the 'not specified' label."""
    return F.coalesce(col, F.lit(UNSPECIFIED_REASON))


def line_receipt_facts(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """The shared input of the lateness and reject marts: one row per
    received order line, with its supplier and promised date, its number of
    line rows (``copies``), its last receipt date and, in ``reasons``, the
    received and rejected quantity per reject reason.  No mart has to bring
    the rows of a line together again.

    Both sides are hash-partitioned on ``po_line_id`` once (receipts
    explicitly, since their deduplication partitioned them on the receipt
    id); the per-line aggregates and their join then need no further
    shuffle of fact rows.  A
    line row repeated k times (its contract staged k times) has ``copies`` k
    and counts k times in every mart, as a join of line rows would.
    """
    per_line = (
        receipts.where(F.col("po_line_id").isNotNull())
        .repartition("po_line_id")
        .groupBy("po_line_id", reason_label(F.col("reject_reason")).alias("reject_reason"))
        .agg(
            F.max("receipt_date").alias("last_receipt_date"),
            F.sum("qty_received").cast("bigint").alias("qty_received"),
            F.sum("qty_rejected").cast("bigint").alias("qty_rejected"),
        )
        .groupBy("po_line_id")
        .agg(
            F.max("last_receipt_date").alias("last_receipt_date"),
            F.collect_list(F.struct("reject_reason", "qty_received", "qty_rejected")).alias("reasons"),
        )
    )
    # Copies of one line id share its supplier and promised date; keying the
    # count by the line id alone reuses a partitioning on it when the lines
    # already have one (right after deduplication).
    copies = (
        lines.where(F.col("po_line_id").isNotNull())
        .groupBy("po_line_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("supplier_id").alias("supplier_id"),
            F.max("promised_delivery_date").alias("promised_delivery_date"),
        )
    )
    return copies.join(per_line, "po_line_id")


def _by_reason(facts: DataFrame) -> DataFrame:
    """A row per received order line and reject reason."""
    return facts.select("supplier_id", "copies", F.inline("reasons"))


def spend_facts(lines: DataFrame) -> DataFrame:
    """Spend per supplier, department and contract flag: the shared input of
    the spend marts, a few rows per supplier however many lines there are."""
    return lines.groupBy("supplier_id", "dept_id", "contract_flag").agg(F.sum("amount").alias("amount"))


def supplier_delay_from_facts(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    late = delay_days(F.col("last_receipt_date"), F.col("promised_delivery_date"))
    agg = facts.withColumn("delay_days", late).groupBy("supplier_id").agg(
        F.sum("copies").cast("bigint").alias("lines_total"),
        F.sum(F.when(F.col("delay_days") > 0, F.col("copies")).otherwise(0)).cast("bigint").alias("lines_delayed"),
        F.sum(F.col("delay_days") * F.col("copies")).cast("bigint").alias("_delay_sum"),
        F.max("delay_days").alias("max_delay_days"),
    )
    named = lookup(agg, suppliers, "supplier_id", ["supplier_name"])
    mart = named.select(
        "supplier_id",
        "supplier_name",
        "lines_total",
        "lines_delayed",
        percent(F.col("lines_delayed"), F.col("lines_total")).alias("delayed_share_pct"),
        round_ratio(F.col("_delay_sum"), F.col("lines_total")).alias("avg_delay_days"),
        "max_delay_days",
    )
    return in_report_order(mart, "supplier_delay")


def supplier_delay(lines: DataFrame, receipts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: received line rows, late rows, late share, mean and
    maximum days late, each line judged by its last receipt against its
    promised date.  Unreceived lines are invisible."""
    return supplier_delay_from_facts(line_receipt_facts(lines, receipts), suppliers)


def supplier_rejects_from_facts(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    agg = _by_reason(facts).groupBy("supplier_id").agg(
        F.sum(F.col("qty_received") * F.col("copies")).cast("bigint").alias("qty_received_total"),
        F.sum(F.col("qty_rejected") * F.col("copies")).cast("bigint").alias("qty_rejected_total"),
    )
    named = lookup(agg, suppliers, "supplier_id", ["supplier_name"])
    mart = named.select(
        "supplier_id",
        "supplier_name",
        "qty_received_total",
        "qty_rejected_total",
        percent(F.col("qty_rejected_total"), F.col("qty_received_total")).alias("reject_share_pct"),
    )
    return in_report_order(mart, "supplier_rejects")


def supplier_rejects(receipts: DataFrame, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Received and rejected quantity per supplier and the quantity-weighted
    reject share; a line row repeated k times counts its receipts k times."""
    return supplier_rejects_from_facts(line_receipt_facts(lines, receipts), suppliers)


def supplier_reject_reasons_from_facts(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    agg = _by_reason(facts).groupBy("supplier_id", "reject_reason").agg(
        F.sum(F.col("qty_rejected") * F.col("copies")).cast("bigint").alias("qty_rejected_total")
    )
    named = lookup(agg, suppliers, "supplier_id", ["supplier_name"])
    mart = named.select("supplier_id", "supplier_name", "reject_reason", "qty_rejected_total")
    return in_report_order(mart, "supplier_reject_reasons")


def supplier_reject_reasons(receipts: DataFrame, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rejected quantity per supplier and reason, clean receipts included."""
    return supplier_reject_reasons_from_facts(line_receipt_facts(lines, receipts), suppliers)


def contract_share_from_facts(spend: DataFrame) -> DataFrame:
    agg = spend.groupBy("contract_flag").agg(F.sum("amount").cast("decimal(28,2)").alias("amount_total"))
    shares = share_of_total(agg, "amount_total", "share_pct", lambda part, whole: percent(part, whole, num_scale=2, den_scale=2))
    mart = shares.select("contract_flag", "amount_total", "share_pct")
    return in_report_order(mart, "contract_share")


def contract_share(lines: DataFrame) -> DataFrame:
    """Spend and share of all spend per contract flag.

    The share window runs over the aggregated rows (one per flag), never over
    line rows.
    """
    return contract_share_from_facts(spend_facts(lines))


def off_contract_spend(lines: DataFrame, key: str) -> DataFrame:
    """Off-contract spend, total spend and share per group, only groups with
    off-contract spend above zero.  Expired contracts count as covered.
    Works on line rows or on already summed spend rows."""
    off = F.sum(F.when(F.col("contract_flag") == F.lit(FLAG_NO_CONTRACT), F.col("amount")).otherwise(F.lit(0)))
    agg = lines.groupBy(key).agg(
        off.cast("decimal(28,2)").alias("amount_no_contract"), F.sum("amount").cast("decimal(28,2)").alias("amount_total")
    )
    return agg.where(F.col("amount_no_contract") > 0).select(
        key,
        "amount_no_contract",
        "amount_total",
        percent(F.col("amount_no_contract"), F.col("amount_total"), num_scale=2, den_scale=2).alias("no_contract_share_pct"),
    )


def no_contract_suppliers_from_facts(spend: DataFrame, suppliers: DataFrame) -> DataFrame:
    named = lookup(off_contract_spend(spend, "supplier_id"), suppliers, "supplier_id", ["supplier_name"])
    mart = named.select("supplier_id", "supplier_name", "amount_no_contract", "amount_total", "no_contract_share_pct")
    return in_report_order(mart, "no_contract_suppliers")


def no_contract_suppliers(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Off-contract spend, total spend and off-contract share per supplier
    with any off-contract spend, sorted by share (NULLs first) then spend."""
    return no_contract_suppliers_from_facts(spend_facts(lines), suppliers)


def no_contract_depts_from_facts(spend: DataFrame, departments: DataFrame) -> DataFrame:
    named = lookup(off_contract_spend(spend, "dept_id"), departments, "dept_id", ["dept_name"])
    mart = named.select("dept_id", "dept_name", "amount_no_contract", "amount_total", "no_contract_share_pct")
    return in_report_order(mart, "no_contract_depts")


def no_contract_depts(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """The same as :func:`no_contract_suppliers`, per buying department."""
    return no_contract_depts_from_facts(spend_facts(lines), departments)


def build_all_marts(
    lines: DataFrame,
    receipts: DataFrame,
    suppliers: DataFrame,
    departments: DataFrame,
    keep: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """The six marts from cleansed tables, keyed by mart name.

    The two fact tables they share are built once; ``keep`` may store them
    (and return the stored copy) so every mart reads them instead of
    recomputing them.
    """
    facts = line_receipt_facts(lines, receipts)
    spend = spend_facts(lines)
    if keep is not None:
        facts = keep("line_receipt_facts", facts)
        spend = keep("spend_facts", spend)
    return marts_from_facts(facts, spend, suppliers, departments)


def marts_from_facts(facts: DataFrame, spend: DataFrame, suppliers: DataFrame, departments: DataFrame) -> dict[str, DataFrame]:
    """The six marts from the two fact tables they share."""
    return {
        "supplier_delay": supplier_delay_from_facts(facts, suppliers),
        "supplier_rejects": supplier_rejects_from_facts(facts, suppliers),
        "supplier_reject_reasons": supplier_reject_reasons_from_facts(facts, suppliers),
        "contract_share": contract_share_from_facts(spend),
        "no_contract_suppliers": no_contract_suppliers_from_facts(spend, suppliers),
        "no_contract_depts": no_contract_depts_from_facts(spend, departments),
    }


# Jobs over a folder of staged tables.


def _inputs(spark: SparkSession, tables_dir: str) -> Staged:
    return read_staged(spark, tables_dir)


def _fact_receipts(staged: Staged) -> DataFrame:
    return cleanse_receipts(staged.receipts_qc, columns=FACT_RECEIPTS)


def supplier_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _inputs(spark, tables_dir)
    return store_mart(spark, "supplier_delay", supplier_delay(line_rows(s, columns=FACT_LINES), _fact_receipts(s), cleanse_suppliers(s.suppliers)))


def supplier_delay_by_exists_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _inputs(spark, tables_dir)
    return supplier_delay(kept_lines(s, columns=FACT_LINES), _fact_receipts(s), cleanse_suppliers(s.suppliers))


def supplier_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _inputs(spark, tables_dir)
    mart = supplier_rejects(_fact_receipts(s), line_rows(s, columns=FACT_LINES), cleanse_suppliers(s.suppliers))
    return store_mart(spark, "supplier_rejects", mart)


def supplier_reject_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _inputs(spark, tables_dir)
    mart = supplier_reject_reasons(_fact_receipts(s), line_rows(s, columns=FACT_LINES), cleanse_suppliers(s.suppliers))
    return store_mart(spark, "supplier_reject_reasons", mart)


def contract_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_mart(spark, "contract_share", contract_share(line_rows(_inputs(spark, tables_dir), columns=SPEND_LINES)))


def no_contract_suppliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _inputs(spark, tables_dir)
    return store_mart(spark, "no_contract_suppliers", no_contract_suppliers(line_rows(s, columns=SPEND_LINES), cleanse_suppliers(s.suppliers)))


def no_contract_depts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _inputs(spark, tables_dir)
    return store_mart(spark, "no_contract_depts", no_contract_depts(line_rows(s, columns=SPEND_LINES), cleanse_departments(s.departments)))


def line_delay_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each received line row with promised date, last receipt and days late:
    the rows the lateness mart aggregates."""
    s = _inputs(spark, tables_dir)
    return line_delays(line_rows(s, columns=FACT_LINES), _fact_receipts(s))


def receipt_lines(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Each receipt paired with every line row of its (non-NULL) line id."""
    r = receipts.where(F.col("po_line_id").isNotNull()).select(
        "receipt_id", "po_line_id", "receipt_date", "qty_received", "qty_rejected"
    )
    ln = lines.select("po_line_id", "supplier_id", "dept_id", "promised_delivery_date")
    return r.join(ln, "po_line_id", "inner").select(
        "receipt_id", "po_line_id", "supplier_id", "dept_id", "receipt_date", "promised_delivery_date", "qty_received", "qty_rejected"
    )


def receipt_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _inputs(spark, tables_dir)
    return receipt_lines(cleanse_receipts(s.receipts_qc), line_rows(s))


def last_receipt_per_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest receipt date and receipt count per line id among kept receipts;
    receipts of unknown lines still count, NULL ids form one row."""
    return last_receipt_per_line(cleanse_receipts(_inputs(spark, tables_dir).receipts_qc))


# Reference SQL (DuckDB) over the staged tables.

_DELAY_ROWS = (
    "SELECT l.po_line_id, l.supplier_id, l.promised_delivery_date, r.last_receipt_date, "
    "CAST(greatest(date_diff('day', l.promised_delivery_date, r.last_receipt_date), 0) AS INTEGER) AS delay_days "
    "FROM {lines} AS l JOIN (SELECT po_line_id, max(receipt_date) AS last_receipt_date FROM kept_receipts "
    "GROUP BY po_line_id) AS r ON r.po_line_id = l.po_line_id"
)


def _sql_supplier_delay(rows: str, **columns: str) -> str:
    return with_cleansed(
        "SELECT d.supplier_id, s.supplier_name, count(*) AS lines_total, "
        "CAST(sum(CASE WHEN delay_days > 0 THEN 1 ELSE 0 END) AS BIGINT) AS lines_delayed, "
        + sql_percent("sum(CASE WHEN delay_days > 0 THEN 1 ELSE 0 END)", "count(*)")
        + " AS delayed_share_pct, "
        + sql_round_ratio("sum(delay_days)", "count(*)")
        + " AS avg_delay_days, max(delay_days) AS max_delay_days FROM ("
        + _DELAY_ROWS.format(lines=rows)
        + ") AS d LEFT JOIN kept_suppliers AS s ON s.supplier_id = d.supplier_id GROUP BY d.supplier_id, s.supplier_name",
        **columns,
    )


_SUPPLIER_REJECTS = (
    "SELECT l.supplier_id, s.supplier_name, CAST(sum(r.qty_received) AS BIGINT) AS qty_received_total, "
    "CAST(sum(r.qty_rejected) AS BIGINT) AS qty_rejected_total, "
    + sql_percent("sum(r.qty_rejected)", "sum(r.qty_received)")
    + " AS reject_share_pct FROM kept_receipts AS r JOIN line_rows AS l ON l.po_line_id = r.po_line_id "
    "LEFT JOIN kept_suppliers AS s ON s.supplier_id = l.supplier_id GROUP BY l.supplier_id, s.supplier_name"
)
_SUPPLIER_REJECT_REASONS = (
    f"SELECT l.supplier_id, s.supplier_name, COALESCE(r.reject_reason, '{UNSPECIFIED_REASON}') AS reject_reason, "
    "CAST(sum(r.qty_rejected) AS BIGINT) AS qty_rejected_total FROM kept_receipts AS r "
    "JOIN line_rows AS l ON l.po_line_id = r.po_line_id LEFT JOIN kept_suppliers AS s ON s.supplier_id = l.supplier_id "
    f"GROUP BY l.supplier_id, s.supplier_name, COALESCE(r.reject_reason, '{UNSPECIFIED_REASON}')"
)
_CONTRACT_SHARE = (
    "SELECT contract_flag, sum(amount) AS amount_total, "
    + sql_percent("sum(amount)", "sum(sum(amount)) OVER ()", num_scale=2, den_scale=2)
    + " AS share_pct FROM line_rows GROUP BY contract_flag"
)


def _sql_off_contract(key: str, name_col: str, dim: str) -> str:
    off = "sum(CASE WHEN l.contract_flag = 'no_contract' THEN l.amount ELSE 0 END)"
    return (
        f"SELECT l.{key}, d.{name_col}, {off} AS amount_no_contract, sum(l.amount) AS amount_total, "
        + sql_percent(off, "sum(l.amount)", num_scale=2, den_scale=2)
        + f" AS no_contract_share_pct FROM line_rows AS l LEFT JOIN {dim} AS d ON d.{key} = l.{key} "
        f"GROUP BY l.{key}, d.{name_col} HAVING {off} > 0"
    )


_NO_CONTRACT_SUPPLIERS = _sql_off_contract("supplier_id", "supplier_name", "kept_suppliers")
_NO_CONTRACT_DEPTS = _sql_off_contract("dept_id", "dept_name", "kept_departments")

_FACT_COLUMNS = {"lines": FACT_LINES, "receipts": FACT_RECEIPTS}
SUPPLIER_DELAY_SQL = _sql_supplier_delay("line_rows", **_FACT_COLUMNS)
SUPPLIER_DELAY_BY_EXISTS_FLAG_SQL = _sql_supplier_delay("kept_lines", **_FACT_COLUMNS)
LINE_DELAY_DAYS_SQL = with_cleansed(_DELAY_ROWS.format(lines="line_rows"), **_FACT_COLUMNS)
SUPPLIER_REJECTS_SQL = with_cleansed(_SUPPLIER_REJECTS, **_FACT_COLUMNS)
SUPPLIER_REJECT_REASONS_SQL = with_cleansed(_SUPPLIER_REJECT_REASONS, **_FACT_COLUMNS)
CONTRACT_SHARE_SQL = with_cleansed(_CONTRACT_SHARE, lines=SPEND_LINES)
NO_CONTRACT_SUPPLIERS_SQL = with_cleansed(_NO_CONTRACT_SUPPLIERS, lines=SPEND_LINES)
NO_CONTRACT_DEPTS_SQL = with_cleansed(_NO_CONTRACT_DEPTS, lines=SPEND_LINES)

#: The marts as built from the stored cleansed tables, which were deduplicated on all columns.
STORED_MARTS_SQL = {
    "supplier_delay": _sql_supplier_delay("line_rows"),
    "supplier_rejects": with_cleansed(_SUPPLIER_REJECTS),
    "supplier_reject_reasons": with_cleansed(_SUPPLIER_REJECT_REASONS),
    "contract_share": with_cleansed(_CONTRACT_SHARE),
    "no_contract_suppliers": with_cleansed(_NO_CONTRACT_SUPPLIERS),
    "no_contract_depts": with_cleansed(_NO_CONTRACT_DEPTS),
}

RECEIPT_LINES_SQL = with_cleansed(
    "SELECT r.receipt_id, r.po_line_id, l.supplier_id, l.dept_id, r.receipt_date, l.promised_delivery_date, "
    "r.qty_received, r.qty_rejected FROM kept_receipts AS r JOIN line_rows AS l ON l.po_line_id = r.po_line_id"
)

LAST_RECEIPT_PER_LINE_SQL = with_cleansed(
    "SELECT po_line_id, max(receipt_date) AS last_receipt_date, count(*) AS receipt_count FROM kept_receipts GROUP BY po_line_id"
)
