"""Spend in one currency, and what drives its change from year to year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.casts import strict_date, strict_decimal, strict_int
from supplyscope.functions.ratios import round_ratio, sql_round_ratio
from supplyscope.functions.text import clean_text
from supplyscope.plans.cleanse import CLEANSED_CONTRACTS_SQL, cleanse_contracts, cleanse_departments, cleanse_suppliers, kept_lines, with_cleansed
from supplyscope.plans.marts import contract_share_from_facts, no_contract_depts_from_facts, no_contract_suppliers_from_facts, spend_facts
from supplyscope.session import fresh_folder
from supplyscope.sources.tables import TableStore, read_staged

HOME_CURRENCY = "RUB"


def daily_rates(staged_rates: DataFrame, until: dt.date) -> DataFrame:
    """(currency, day, rate_date, rate, units) for every day up to ``until``.

    A rate holds until the next one of its currency; of several for one day the
    latest published counts.  Rates are few per currency and year, so a row per day
    is too, and order lines find theirs by an equal day."""
    typed = staged_rates.select(
        clean_text("currency").alias("currency"),
        strict_date("rate_date", "exchange_rates.rate_date").alias("rate_date"),
        strict_date("published_at", "exchange_rates.published_at").alias("published_at"),
        strict_decimal("rate", "exchange_rates.rate", scale=4).alias("rate"),
        strict_int("units", "exchange_rates.units").alias("units"),
    )
    latest = F.max(F.struct("published_at", "rate", "units")).alias("latest")
    rates = typed.where(F.col("rate_date") <= F.lit(until)).groupBy("currency", "rate_date").agg(latest)
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    held = rates.withColumn("last_day", F.coalesce(F.date_sub(following, 1), F.lit(until)))
    return held.select("currency", F.explode(F.sequence("rate_date", "last_day")).alias("day"), "rate_date", "latest.rate", "latest.units")


def rouble_lines(lines: DataFrame, contracts: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Order lines with the currency of their contract and their amount in roubles
    at the rate of the order date; ``amount_rub`` is NULL where no rate is known."""
    known = contracts.select("contract_id", "currency")
    until = lines.agg(F.max("po_date")).first()[0] or dt.date.min
    rates = daily_rates(staged_rates, until)
    priced = lines.join(known, "contract_id", "left").withColumn("currency", F.coalesce("currency", F.lit(HOME_CURRENCY)))
    foreign = (priced["currency"] != HOME_CURRENCY) & (priced["currency"] == rates["currency"]) & (priced["po_date"] == rates["day"])
    converted = round_ratio((F.col("amount") * 100).cast("decimal(38,0)") * (F.col("rate") * 10_000).cast("decimal(38,0)"), F.col("units").cast("bigint") * 1_000_000)
    amount = F.when(priced["currency"] == HOME_CURRENCY, F.col("amount")).otherwise(converted)
    return priced.join(rates, foreign, "left").select(*[priced[c] for c in priced.columns], "rate_date", amount.cast("decimal(18,2)").alias("amount_rub"))


ROUBLE_LINES = "po_line_id supplier_id dept_id contract_id contract_flag po_date amount"
ROUBLE_COLUMNS = ["po_line_id", "supplier_id", "dept_id", "contract_flag", "currency", "rate_date", "amount_rub"]


def build_rouble_marts(store: TableStore, converted: DataFrame, suppliers: DataFrame, departments: DataFrame) -> DataFrame:
    """Store the converted lines and the three spend marts over them, in the layer
    ``dm_rub``; returns the stored lines."""
    pending = store.begin()
    pending.write("dm_rub", "lines", converted.select(*ROUBLE_COLUMNS))
    lines = pending.read("dm_rub", "lines")
    pending.write("dm_rub", "spend_facts", spend_facts(lines.withColumnRenamed("amount_rub", "amount")))
    spend = pending.read("dm_rub", "spend_facts")
    marts = {
        "contract_share": contract_share_from_facts(spend),
        "no_contract_suppliers": no_contract_suppliers_from_facts(spend, suppliers),
        "no_contract_depts": no_contract_depts_from_facts(spend, departments),
    }
    pending.write_all("dm_rub", marts)
    pending.commit()
    return store.read("dm_rub", "lines")


def _converted(spark: SparkSession, tables_dir: str, columns: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    rates = spark.read.parquet(f"{tables_dir.rstrip('/')}/exchange_rates.parquet")
    return rouble_lines(kept_lines(s, columns=columns), cleanse_contracts(s.contracts), rates)


def rouble_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    store = TableStore(spark, fresh_folder(spark, "rouble-marts"))
    return build_rouble_marts(store, _converted(spark, tables_dir, ROUBLE_LINES), cleanse_suppliers(s.suppliers), cleanse_departments(s.departments))


#: The two years that are compared, first and last day included.
YEARS = (dt.date(2024, 7, 11), dt.date(2025, 7, 5)), (dt.date(2025, 7, 6), dt.date(2026, 6, 30))
DRIVER_LINES = "po_line_id supplier_id item_id contract_id po_date qty_ordered amount"


def spend_change_drivers(converted: DataFrame, years=YEARS) -> DataFrame:
    """Per item, spend in two years and what explains the difference: other
    quantities at the old average price, other prices at the same suppliers, and the
    rest, which is the move to other suppliers.

    An item bought in one of the years only has its whole change in quantities."""
    before, after = (F.col("po_date").between(*[F.lit(d) for d in year]) for year in years)
    lines = converted.where(F.col("item_id").isNotNull() & F.col("amount_rub").isNotNull() & (before | after))
    zero = F.lit(0)
    sums = {f"{name}{i}": F.coalesce(F.sum(F.when(period, F.col(column))), zero) for i, period in enumerate((before, after)) for name, column in (("a", "amount_rub"), ("q", "qty_ordered"))}
    per_supplier = lines.groupBy("item_id", "supplier_id").agg(*[s.alias(n) for n, s in sums.items()])

    def scaled(quantity: str, amount: str, by: str):
        return round_ratio(F.col(quantity) * (F.col(amount) * 100).cast("decimal(38,0)"), F.col(by) * 100, precision=28)

    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    price = F.when(both, F.col("a1") - scaled("q1", "a0", "q0")).otherwise(zero)
    items = per_supplier.withColumn("price", price).groupBy("item_id").agg(*[F.sum(c).cast("decimal(28,2)" if c[0] == "a" else "bigint").alias(c) for c in sums], F.sum("price").alias("price"))
    change = F.col("a1") - F.col("a0")
    bought_in_both = (F.col("q0") != 0) & (F.col("q1") != 0)
    volume = F.when(bought_in_both, scaled("q1", "a0", "q0") - F.col("a0")).otherwise(change)
    price = F.when(bought_in_both, F.col("price")).otherwise(zero)
    money = "decimal(28,2)"
    return items.select(
        "item_id",
        F.col("a0").alias("amount_before"),
        F.col("a1").alias("amount_after"),
        volume.cast(money).alias("volume_effect"),
        price.cast(money).alias("price_effect"),
        (change - volume - price).cast(money).alias("supplier_effect"),
    )


def spend_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_change_drivers(_converted(spark, tables_dir, DRIVER_LINES))


# Reference SQL (DuckDB) over the staged tables.

_RATES = (
    "rates AS (SELECT trim(currency, ' ') AS currency, CAST(rate_date AS DATE) AS rate_date, CAST(published_at AS DATE) AS published_at, "
    "CAST(rate AS DECIMAL(18,4)) AS rate, CAST(units AS INTEGER) AS units FROM exchange_rates)"
)
_PRICED = (
    "priced AS (SELECT l.*, coalesce(c.currency, 'RUB') AS currency, (SELECT max(struct_pack(d := r.rate_date, p := r.published_at, rate := r.rate, units := r.units)) "
    "FROM rates AS r WHERE coalesce(c.currency, 'RUB') <> 'RUB' AND r.currency = c.currency AND r.rate_date <= l.po_date) AS r "
    f"FROM kept_lines AS l LEFT JOIN ({CLEANSED_CONTRACTS_SQL}) AS c ON c.contract_id = l.contract_id)"
)
_CONVERTED = (
    "converted AS (SELECT *, r.d AS rate_date, CASE WHEN currency = 'RUB' THEN amount ELSE "
    + sql_round_ratio("CAST(amount * 100 AS HUGEINT) * CAST(r.rate * 10000 AS HUGEINT)", "r.units * 1000000")
    + " END AS amount_rub FROM priced)"
)
ROUBLE_SPEND_SQL = with_cleansed(f"SELECT {', '.join(ROUBLE_COLUMNS)} FROM converted", _RATES, _PRICED, _CONVERTED, lines=ROUBLE_LINES)


def _sql_scaled(quantity: str, amount: str, by: str) -> str:
    return sql_round_ratio(f"{quantity} * CAST({amount} * 100 AS HUGEINT)", f"{by} * 100")


_BETWEEN = [f"po_date BETWEEN DATE '{a}' AND DATE '{b}'" for a, b in YEARS]
_SUMS = ", ".join(f"coalesce(sum({c}) FILTER ({p}), 0) AS {n}{i}" for i, p in enumerate(_BETWEEN) for n, c in (("a", "amount_rub"), ("q", "qty_ordered")))
SPEND_CHANGE_DRIVERS_SQL = with_cleansed(
    "SELECT item_id, amount_before, amount_after, volume_effect, price_effect, "
    "amount_after - amount_before - volume_effect - price_effect AS supplier_effect FROM (SELECT i.item_id, a0 AS amount_before, a1 AS amount_after, "
    f"CASE WHEN q0 = 0 OR q1 = 0 THEN a1 - a0 ELSE {_sql_scaled('q1', 'a0', 'q0')} - a0 END AS volume_effect, "
    "CASE WHEN q0 = 0 OR q1 = 0 THEN 0 ELSE coalesce(p.price, 0) END AS price_effect FROM items AS i LEFT JOIN prices AS p ON p.item_id = i.item_id)",
    _RATES,
    _PRICED,
    _CONVERTED,
    f"used AS (SELECT * FROM converted WHERE item_id IS NOT NULL AND amount_rub IS NOT NULL AND ({' OR '.join(_BETWEEN)}))",
    f"items AS (SELECT item_id, {_SUMS} FROM used GROUP BY item_id)",
    f"sources AS (SELECT item_id, supplier_id, {_SUMS} FROM used GROUP BY item_id, supplier_id)",
    f"prices AS (SELECT item_id, sum(a1 - {_sql_scaled('q1', 'a0', 'q0')}) AS price FROM sources WHERE q0 > 0 AND q1 > 0 GROUP BY item_id)",
    lines=DRIVER_LINES,
)
