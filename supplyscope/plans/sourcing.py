"""Where buying could do better: suppliers worth choosing, contracts that were
there but not used, and orders that keep bypassing a contract."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.ratios import percent, round_ratio, sql_percent, sql_round_ratio
from supplyscope.plans.cleanse import cleanse_contracts, cleanse_receipts, kept_lines, with_cleansed
from supplyscope.sources.specs import FLAG_NO_CONTRACT
from supplyscope.sources.tables import read_staged

FRONTIER_LINES = "po_line_id supplier_id item_id qty_ordered amount promised_delivery_date"
FRONTIER_RECEIPTS = "po_line_id receipt_date qty_received qty_rejected"
MEASURES = ["avg_price", "delayed_share_pct", "reject_share_pct"]


def unbeaten(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that no other row beats: as low in every measure and lower in one.

    In the order of the first measure, only the lowest values of the other two so
    far can beat a row.  They form a staircase, which a binary search looks up."""
    rows = rows.sort_values(MEASURES)
    kept, second, third, last = [], [], [], None
    for values in rows[MEASURES].itertuples(index=False, name=None):
        if values != last:
            place = bisect_right(second, values[1])
            last, free = values, place == 0 or third[place - 1] > values[2]
            if free:
                start = place - 1 if place and second[place - 1] == values[1] else place
                end = start
                while end < len(third) and third[end] >= values[2]:
                    end += 1
                second[start:end], third[start:end] = [values[1]], [values[2]]
        kept.append(free)
    return rows[kept]


def item_supplier_frontier(lines: DataFrame, receipts: DataFrame, min_lines: int = 5, parts: int = 16) -> DataFrame:
    """Per item, the suppliers that no other supplier beats on price, punctuality
    and quality, among those with at least ``min_lines`` received lines.

    The suppliers of an item are first compared in ``parts`` groups of their own,
    so only the unbeaten ones of each group meet in one task."""
    per_line = receipts.where(F.col("po_line_id").isNotNull()).groupBy("po_line_id").agg(
        F.max("receipt_date").alias("last_date"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("qty_received", "qty_rejected")]
    )
    received = lines.where(F.col("item_id").isNotNull() & F.col("supplier_id").isNotNull()).join(per_line, "po_line_id")
    late = F.coalesce((F.col("last_date") > F.col("promised_delivery_date")).cast("int"), F.lit(0))
    sums = received.groupBy("item_id", "supplier_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(late).alias("late"), *[F.sum(c).alias(c) for c in ("amount", "qty_ordered", "qty_received", "qty_rejected")]
    )
    figures = sums.where(F.col("lines") >= min_lines).select(
        "item_id",
        "supplier_id",
        "lines",
        round_ratio(F.col("amount"), F.col("qty_ordered"), num_scale=2).alias("avg_price"),
        percent(F.col("late"), F.col("lines")).alias("delayed_share_pct"),
        percent(F.col("qty_rejected"), F.col("qty_received")).alias("reject_share_pct"),
    )
    whole = figures.dropna(subset=MEASURES)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        return unbeaten(rows)

    part = F.pmod(F.xxhash64("supplier_id"), F.lit(parts))
    return whole.groupBy("item_id", part).applyInPandas(compared, whole.schema).groupBy("item_id").applyInPandas(compared, whole.schema)


def item_supplier_frontier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return item_supplier_frontier(kept_lines(s, columns=FRONTIER_LINES), cleanse_receipts(s.receipts_qc, columns=FRONTIER_RECEIPTS))


AVOIDABLE_LINES = "po_line_id supplier_id category po_date buyer amount contract_flag"


def avoidable_off_contract(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Off-contract lines for which the supplier had a contract in force for their
    category on the order date, with the number of such contracts and one of them.

    Lines and contracts never meet.  Per supplier and category, a time line holds
    the days on which contracts begin, have ended, or orders were placed.  Running
    sums along it count the contracts in force, and of those begun by a day the one
    that ends last is in force if any is."""
    pair = ["supplier_id", "category"]
    end = F.coalesce("end_date", F.lit("9999-12-30").cast("date"))
    valid = contracts.where(F.col("supplier_id").isNotNull() & F.col("category").isNotNull() & (F.col("start_date") <= end))
    none = F.lit(None).cast(f"struct<end:date,contract_id:{contracts.schema['contract_id'].dataType.simpleString()}>")
    begun = valid.select(*pair, F.col("start_date").alias("day"), F.lit(1).alias("change"), F.struct(end.alias("end"), "contract_id").alias("longest"), F.lit(False).alias("asked"))
    ended = valid.select(*pair, F.date_add(end, 1).alias("day"), F.lit(-1).alias("change"), none.alias("longest"), F.lit(False).alias("asked"))
    off = lines.where(F.col("contract_flag") == FLAG_NO_CONTRACT).where(F.col("supplier_id").isNotNull() & F.col("category").isNotNull())
    ordered = off.select(*pair, F.col("po_date").alias("day"), F.lit(0).alias("change"), none.alias("longest"), F.lit(True).alias("asked"))
    days = begun.unionByName(ended).unionByName(ordered).groupBy(*pair, "day").agg(F.sum("change").alias("change"), F.max("longest").alias("longest"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = days.select(*pair, F.col("day").alias("po_date"), "asked", F.sum("change").over(so_far).alias("covering_contracts"), F.max("longest").over(so_far).alias("longest"))
    covered = state.where(F.col("asked") & (F.col("covering_contracts") > 0))
    return off.join(covered, [*pair, "po_date"]).select("po_line_id", "supplier_id", "buyer", "amount", "covering_contracts", "longest.contract_id")


def avoidable_off_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return avoidable_off_contract(kept_lines(s, columns=AVOIDABLE_LINES), cleanse_contracts(s.contracts))


REPEAT_LINES = "po_line_id po_id po_date supplier_id buyer amount contract_flag"


def repeat_off_contract_buying(lines: DataFrame, gap_days: int = 7) -> DataFrame:
    """Runs of two or more off-contract orders of one buyer at one supplier, each at
    most ``gap_days`` after the one before.

    Orders are summed per day first.  A day that lies further from the day before
    begins a run; counting these beginnings numbers the runs."""
    off = lines.where((F.col("contract_flag") == FLAG_NO_CONTRACT) & F.col("buyer").isNotNull() & F.col("supplier_id").isNotNull())
    pair = ["buyer", "supplier_id"]
    orders = off.groupBy(*pair, "po_id").agg(F.min("po_date").alias("day"), F.sum("amount").alias("amount"))
    days = orders.groupBy(*pair, "day").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    in_time = Window.partitionBy(*pair).orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_time)) > gap_days, F.lit(True)).cast("int")
    runs = days.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_time))
    found = runs.groupBy(*pair, "run").agg(
        F.min("day").alias("first_po_date"), F.max("day").alias("last_po_date"), F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount_total")
    )
    return found.where(F.col("orders") >= 2).drop("run")


def repeat_off_contract_buying_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_off_contract_buying(kept_lines(read_staged(spark, tables_dir), columns=REPEAT_LINES))


# Reference SQL (DuckDB) over the staged tables.

ITEM_SUPPLIER_FRONTIER_SQL = with_cleansed(
    "SELECT f.* FROM figures AS f WHERE NOT EXISTS (SELECT 1 FROM figures AS o WHERE o.item_id = f.item_id AND "
    + " AND ".join(f"o.{m} <= f.{m}" for m in MEASURES)
    + " AND ("
    + " OR ".join(f"o.{m} < f.{m}" for m in MEASURES)
    + "))",
    "received AS (SELECT l.*, r.last_date, r.received, r.rejected FROM kept_lines AS l JOIN (SELECT po_line_id, max(receipt_date) AS last_date, "
    "sum(coalesce(qty_received, 0)) AS received, sum(coalesce(qty_rejected, 0)) AS rejected FROM kept_receipts GROUP BY po_line_id) AS r "
    "ON r.po_line_id = l.po_line_id WHERE l.item_id IS NOT NULL AND l.supplier_id IS NOT NULL)",
    "figures AS (SELECT * FROM (SELECT item_id, supplier_id, count(*) AS lines, "
    + sql_round_ratio("sum(amount)", "sum(qty_ordered)", num_scale=2)
    + " AS avg_price, "
    + sql_percent("sum(CASE WHEN last_date > promised_delivery_date THEN 1 ELSE 0 END)", "count(*)")
    + " AS delayed_share_pct, "
    + sql_percent("sum(rejected)", "sum(received)")
    + " AS reject_share_pct FROM received GROUP BY item_id, supplier_id HAVING count(*) >= 5) "
    "WHERE avg_price IS NOT NULL AND delayed_share_pct IS NOT NULL AND reject_share_pct IS NOT NULL)",
    lines=FRONTIER_LINES,
    receipts=FRONTIER_RECEIPTS,
)

AVOIDABLE_OFF_CONTRACT_SQL = with_cleansed(
    "SELECT l.po_line_id, l.supplier_id, l.buyer, l.amount, count(*) AS covering_contracts, "
    "max(struct_pack(e := coalesce(c.end_date, DATE '9999-12-30'), id := c.contract_id)).id AS contract_id FROM kept_lines AS l "
    "JOIN kept_contracts AS c ON c.supplier_id = l.supplier_id AND c.category = l.category AND c.start_date <= l.po_date "
    "AND (c.end_date IS NULL OR c.end_date >= l.po_date) WHERE l.contract_flag = 'no_contract' "
    "GROUP BY l.po_line_id, l.supplier_id, l.buyer, l.amount",
    lines=AVOIDABLE_LINES,
)

REPEAT_OFF_CONTRACT_BUYING_SQL = with_cleansed(
    "SELECT buyer, supplier_id, min(day) AS first_po_date, max(day) AS last_po_date, count(*) AS orders, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total FROM numbered GROUP BY buyer, supplier_id, run HAVING count(*) >= 2",
    "orders AS (SELECT buyer, supplier_id, po_id, min(po_date) AS day, sum(amount) AS amount FROM kept_lines "
    "WHERE contract_flag = 'no_contract' AND buyer IS NOT NULL AND supplier_id IS NOT NULL GROUP BY buyer, supplier_id, po_id)",
    "marked AS (SELECT *, CASE WHEN date_diff('day', lag(day) OVER w, day) <= 7 THEN 0 ELSE 1 END AS begins FROM orders "
    "WINDOW w AS (PARTITION BY buyer, supplier_id ORDER BY day, po_id))",
    "numbered AS (SELECT *, sum(begins) OVER (PARTITION BY buyer, supplier_id ORDER BY day, po_id) AS run FROM marked)",
    lines=REPEAT_LINES,
)
