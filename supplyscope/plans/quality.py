"""Data-quality checks on staged and cleansed tables.

Referential checks are anti joins against the distinct keys of the other
table; rows whose reference is NULL are routed around the join (they cannot
match) so they never gather in one shuffle partition.  Profiles unpivot the
columns into (column, value) pairs instead of running one distinct count per
column, so the work is one scan and one shuffle per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.casts import PARSERS
from supplyscope.functions.text import is_blank, is_padded
from supplyscope.plans.cleanse import (
    cleanse_contracts,
    cleanse_receipts,
    cleanse_suppliers,
    kept_lines,
    with_cleansed,
)
from supplyscope.plans.pipeline import cleanse_all, stage_parquet
from supplyscope.session import fresh_folder
from supplyscope.sources.specs import ALL_SPECS, TableSpec
from supplyscope.sources.tables import Staged, TableStore, read_staged


def _missing_reference(facts: DataFrame, key: str, known_keys: DataFrame) -> DataFrame:
    """Rows of ``facts`` whose ``key`` is NULL or absent from ``known_keys``."""
    keyed = facts.where(F.col(key).isNotNull()).join(known_keys, key, "left_anti")
    return keyed.unionByName(facts.where(F.col(key).isNull()))


def orphan_receipts(receipts: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Kept receipts that point to no staged order line."""
    known = staged_lines.where(F.col("po_line_id").isNotNull()).select("po_line_id").distinct()
    return _missing_reference(receipts, "po_line_id", known).select("receipt_id", "po_line_id", "receipt_date", "qty_received")


def orphan_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return orphan_receipts(cleanse_receipts(s.receipts_qc), s.po_lines)


def unknown_supplier_lines(lines: DataFrame, staged_suppliers: DataFrame) -> DataFrame:
    """Spend per supplier id that the supplier master does not know (NULL
    included).  Lines are summed per supplier id before the anti join."""
    per_supplier = lines.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount_total"))
    known = staged_suppliers.where(F.col("supplier_id").isNotNull()).select("supplier_id").distinct()
    return _missing_reference(per_supplier, "supplier_id", known).select("supplier_id", "lines", "amount_total")


def unknown_supplier_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return unknown_supplier_lines(kept_lines(s), s.suppliers)


def unknown_contract_lines(lines: DataFrame, staged_contracts: DataFrame) -> DataFrame:
    """Lines citing a contract id absent from the staged contracts; the
    cleansing flags these as expired."""
    known = staged_contracts.where(F.col("contract_id").isNotNull()).select("contract_id").distinct()
    cited = lines.where(F.col("contract_id").isNotNull())
    return cited.join(known, "contract_id", "left_anti").select("po_line_id", "contract_id", "supplier_id", "amount")


def unknown_contract_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return unknown_contract_lines(kept_lines(s), s.contracts)


def contract_supplier_mismatch(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Lines bought under a contract that belongs to another supplier."""
    c = contracts.select("contract_id", F.col("supplier_id").alias("contract_supplier_id"))
    cited = lines.where(F.col("supplier_id").isNotNull() & F.col("contract_id").isNotNull())
    joined = cited.join(c, "contract_id")
    return joined.where(F.col("supplier_id") != F.col("contract_supplier_id")).select(
        "po_line_id", "contract_id", F.col("supplier_id").alias("line_supplier_id"), "contract_supplier_id"
    )


def contract_supplier_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return contract_supplier_mismatch(kept_lines(s), cleanse_contracts(s.contracts))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Column profile of one all-text table."""
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[
            expr.alias(f"{kind}__{c}")
            for c in cols
            for kind, expr in (
                ("null", F.sum(F.when(F.col(c).isNull(), 1).otherwise(0))),
                ("blank", F.sum(F.when(is_blank(F.col(c)), 1).otherwise(0))),
                ("padded", F.sum(F.when(is_padded(F.col(c)), 1).otherwise(0))),
                ("maxlen", F.max(F.length(F.col(c)))),
            )
        ],
    )
    per_column = stats.select(
        "row_count",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"null__{c}").cast("bigint").alias("null_count"),
                        F.col(f"blank__{c}").cast("bigint").alias("blank_count"),
                        F.col(f"padded__{c}").cast("bigint").alias("padded_count"),
                        F.col(f"maxlen__{c}").cast("int").alias("max_length"),
                    )
                    for c in cols
                ]
            )
        ).alias("p"),
    ).select("row_count", "p.*")
    pairs = df.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    joined = per_column.join(distinct, "column_name", "left")
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("bigint"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("blank_count", F.lit(0)).cast("bigint").alias("blank_count"),
        F.coalesce("padded_count", F.lit(0)).cast("bigint").alias("padded_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "max_length",
    )


def staging_profile(staged: Staged) -> DataFrame:
    """Column profile of all five staging tables: NULLs, blanks, padded
    values, distinct values and the longest value per column."""
    out = None
    for name, df in staged.items():
        p = profile_table(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def staging_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_profile(read_staged(spark, tables_dir))


def audit_dedup(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """How many rows deduplication removes and how many keys conflict."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.coalesce(F.sum("_rows") - F.sum("_versions"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("_versions") >= 2).cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "keys", "exact_repeats", "conflicting_keys")


def dedup_audit(staged: Staged) -> DataFrame:
    """Per staging table: rows, distinct keys, exact repeats and keys with
    conflicting versions."""
    out = None
    for spec in ALL_SPECS:
        a = audit_dedup(staged.get(spec.name), spec.name, spec.key)
        out = a if out is None else out.unionByName(a)
    return out


def dedup_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_audit(read_staged(spark, tables_dir))


def _bad_condition(spec: TableSpec, column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & PARSERS[spec.rule(column)](c).isNull()


def quarantine_split(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a staged table into rows that cast cleanly, rows with a bad
    typed value, and one row per bad value (table, key, column, value)."""
    typed = [c for c, _ in spec.typed_columns()]
    if not typed:
        empty = df.sparkSession.createDataFrame([], "table_name string, key_value string, column_name string, value string")
        return df, df.limit(0), empty
    conditions = {c: _bad_condition(spec, c) for c in typed}
    any_bad = None
    for cond in conditions.values():
        any_bad = cond if any_bad is None else (any_bad | cond)
    good = df.where(~any_bad)
    bad_rows = df.where(any_bad)
    values = bad_rows.select(
        F.col(spec.key).alias("key_value"),
        F.explode(
            F.array(*[F.when(conditions[c], F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in typed])
        ).alias("bad"),
    ).where(F.col("bad").isNotNull())
    per_value = values.select(F.lit(spec.name).alias("table_name"), "key_value", "bad.column_name", "bad.value")
    return good, bad_rows, per_value


def cast_quarantine(staged: Staged) -> tuple[Staged, dict[str, DataFrame], DataFrame]:
    """Rows that would fail a cast, set aside: the clean staged tables, the
    quarantined rows per table and one row per bad value."""
    good: dict[str, DataFrame] = {}
    bad: dict[str, DataFrame] = {}
    values = None
    for spec in ALL_SPECS:
        g, b, v = quarantine_split(staged.get(spec.name), spec)
        good[spec.name] = g
        bad[spec.name] = b
        values = v if values is None else values.unionByName(v)
    return Staged(**good), bad, values


def load_with_quarantine(store: TableStore, staged: Staged, load_ts=None) -> DataFrame:
    """Load what casts cleanly and set the rest aside.

    Rows with a bad value go to ``quarantine.<table>_rows`` and their values
    to ``quarantine.bad_values``, which is returned; the other rows are staged
    and cleansed into the store.
    """
    good, bad, values = cast_quarantine(staged)
    store.replace_layer("quarantine", {**{f"{n}_rows": df for n, df in bad.items()}, "bad_values": values})
    stage_parquet(store, good)
    cleanse_all(store.spark, store, load_ts)
    return store.read("quarantine", "bad_values")


def cast_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bad values of a load into a fresh store."""
    return load_with_quarantine(TableStore(spark, fresh_folder(spark, "quarantine")), read_staged(spark, tables_dir))


def quantity_balance_check(receipts: DataFrame) -> DataFrame:
    """Receipts whose accepted plus rejected quantity differs from the
    received quantity, or whose rejected quantity is missing."""
    rec, acc, rej = F.col("qty_received"), F.col("qty_accepted"), F.col("qty_rejected")
    unbalanced = (rec.isNotNull() & acc.isNotNull() & rej.isNotNull() & ((acc + rej) != rec)) | rej.isNull()
    return receipts.where(unbalanced).select("receipt_id", "qty_received", "qty_accepted", "qty_rejected", (rec - acc - rej).alias("gap"))


def quantity_balance_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantity_balance_check(cleanse_receipts(read_staged(spark, tables_dir).receipts_qc))


def duplicate_tax_ids(suppliers: DataFrame) -> DataFrame:
    """Tax numbers (inn) held by two or more suppliers, with the sorted ids."""
    return (
        suppliers.where(F.col("inn").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy("inn")
        .agg(F.count(F.lit(1)).alias("suppliers"), F.array_sort(F.collect_list("supplier_id")).alias("supplier_ids"))
        .where(F.col("suppliers") >= 2)
    )


def duplicate_tax_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_tax_ids(cleanse_suppliers(read_staged(spark, tables_dir).suppliers))


# Reference SQL (DuckDB) over the staged tables.

ORPHAN_RECEIPTS_SQL = with_cleansed(
    "SELECT r.receipt_id, r.po_line_id, r.receipt_date, r.qty_received FROM kept_receipts AS r "
    "WHERE r.po_line_id IS NULL OR NOT EXISTS (SELECT 1 FROM po_lines AS p WHERE p.po_line_id = r.po_line_id)"
)

UNKNOWN_SUPPLIER_LINES_SQL = with_cleansed(
    "SELECT supplier_id, count(*) AS lines, sum(amount) AS amount_total FROM kept_lines AS l "
    "WHERE l.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers AS s WHERE s.supplier_id = l.supplier_id) GROUP BY supplier_id"
)

UNKNOWN_CONTRACT_LINES_SQL = with_cleansed(
    "SELECT po_line_id, contract_id, supplier_id, amount FROM kept_lines AS l WHERE l.contract_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM contracts AS c WHERE c.contract_id = l.contract_id)"
)

CONTRACT_SUPPLIER_MISMATCH_SQL = with_cleansed(
    "SELECT l.po_line_id, l.contract_id, l.supplier_id AS line_supplier_id, c.supplier_id AS contract_supplier_id "
    "FROM kept_lines AS l JOIN kept_contracts AS c ON c.contract_id = l.contract_id "
    "WHERE l.supplier_id IS NOT NULL AND l.supplier_id <> c.supplier_id"
)


def _sql_profile_column(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
        f"CAST(count(*) - count(\"{col}\") AS BIGINT) AS null_count, "
        f"CAST(count(*) FILTER (WHERE trim(\"{col}\", ' ') = '') AS BIGINT) AS blank_count, "
        f"CAST(count(*) FILTER (WHERE trim(\"{col}\", ' ') <> '' AND (starts_with(\"{col}\", ' ') OR ends_with(\"{col}\", ' '))) AS BIGINT) AS padded_count, "
        f"CAST(count(DISTINCT \"{col}\") AS BIGINT) AS distinct_count, CAST(max(length(\"{col}\")) AS INTEGER) AS max_length FROM {table}"
    )


STAGING_PROFILE_SQL = " UNION ALL ".join(_sql_profile_column(spec.name, c) for spec in ALL_SPECS for c in spec.column_names)


def _sql_audit(spec: TableSpec) -> str:
    cols = ", ".join(f'"{c}"' for c in spec.column_names)
    return (
        f"SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM {spec.name}) AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT \"{spec.key}\" FROM {spec.name})) AS keys, "
        f"(SELECT count(*) FROM {spec.name}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {spec.name})) AS exact_repeats, "
        f"(SELECT count(*) FROM (SELECT \"{spec.key}\" FROM (SELECT DISTINCT {cols} FROM {spec.name}) GROUP BY \"{spec.key}\" "
        "HAVING count(*) >= 2)) AS conflicting_keys"
    )


DEDUP_AUDIT_SQL = " UNION ALL ".join(_sql_audit(spec) for spec in ALL_SPECS)


def _sql_bad_values(spec: TableSpec) -> list[str]:
    patterns = {
        "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
        "int": ("-?[0-9]+", "INTEGER"),
        "decimal": ("-?[0-9]+(\\.[0-9]{1,2})?", "DECIMAL(18,2)"),
    }
    out = []
    for c, rule in spec.typed_columns():
        pattern, kind = patterns[rule]
        out.append(
            f"SELECT '{spec.name}' AS table_name, \"{spec.key}\" AS key_value, '{c}' AS column_name, \"{c}\" AS value "
            f"FROM {spec.name} WHERE \"{c}\" IS NOT NULL AND (NOT regexp_full_match(\"{c}\", '{pattern}') "
            f"OR try_cast(\"{c}\" AS {kind}) IS NULL)"
        )
    return out


CAST_QUARANTINE_SQL = " UNION ALL ".join(q for spec in ALL_SPECS for q in _sql_bad_values(spec))

QUANTITY_BALANCE_CHECK_SQL = with_cleansed(
    "SELECT receipt_id, qty_received, qty_accepted, qty_rejected, qty_received - qty_accepted - qty_rejected AS gap "
    "FROM kept_receipts WHERE (qty_received IS NOT NULL AND qty_accepted IS NOT NULL AND qty_rejected IS NOT NULL "
    "AND qty_accepted + qty_rejected <> qty_received) OR qty_rejected IS NULL"
)

DUPLICATE_TAX_IDS_SQL = with_cleansed(
    "SELECT inn, count(*) AS suppliers, list_sort(list(supplier_id)) AS supplier_ids FROM kept_suppliers "
    "WHERE inn IS NOT NULL AND supplier_id IS NOT NULL GROUP BY inn HAVING count(*) >= 2"
)
