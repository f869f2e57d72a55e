"""Cleansed tables: deduplicated, cleaned and typed copies of staging.

Each table is deduplicated on its raw business key first, then every column
is treated by its rule (:mod:`supplyscope.sources.specs`), derived columns are
added, and all rows carry the same ``load_dttm``.  A value that fails a cast
in a kept row fails the job; rows dropped by deduplication are never cast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.casts import STRICT
from supplyscope.functions.domain import contract_flag, reject_flag
from supplyscope.functions.text import clean_text
from supplyscope.operators.dedup import dedup_by_key, dedup_latest, dedup_wide, sql_dedup
from supplyscope.sources.specs import (
    ACTIVE_CONTRACT_STATUS,
    CONTRACTS,
    DEPARTMENTS,
    PO_LINES,
    RECEIPTS,
    SUPPLIERS,
    TableSpec,
)
from supplyscope.sources.tables import Staged, persist, read_staged

# The load time used when a job is run for inspection rather than as a
# scheduled load, so repeated runs give identical tables.
PINNED_LOAD_TS = "2026-07-01 00:00:00"


def load_ts_column(load_ts: str | dt.datetime | None) -> Column:
    """A timestamp literal for ``load_dttm``; ``None`` means the pinned time."""
    if load_ts is None:
        load_ts = PINNED_LOAD_TS
    if isinstance(load_ts, dt.datetime):
        load_ts = load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(load_ts).cast("timestamp")


def now_load_ts() -> str:
    """The current UTC time, captured once per run on the driver."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def typed_column(spec: TableSpec, column: str, rule: str) -> Column:
    """One staged column treated by its rule (raw, clean or a strict cast)."""
    c = F.col(column)
    if rule == "raw":
        return c.alias(column)
    if rule == "clean":
        return clean_text(c).alias(column)
    return STRICT[rule](c, f"{spec.name}.{column}").alias(column)


def source_columns(spec: TableSpec, columns: str | None) -> list[str]:
    """The staged columns behind some cleansed ``columns`` (names with spaces
    between them), the key always among them; all without ``columns``."""
    if columns is None:
        return spec.column_names
    asked = {spec.key, *columns.split()}
    if "contract_flag" in asked:
        asked.add("contract_id")
    if "is_rejected" in asked:
        asked.add("qty_rejected")
    return [c for c in spec.column_names if c in asked]


def deduplicate(stg: DataFrame, spec: TableSpec, columns: str | None = None) -> DataFrame:
    """One row per business key of a staged table, by the table's rule.

    With ``columns`` only those are read and compared.  Where rows of one key
    differ, that may keep another of them than a run over all columns."""
    names = source_columns(spec, columns)
    if spec.version:
        return dedup_latest(stg, spec.key, spec.version, names)
    if columns is None and spec in (PO_LINES, RECEIPTS):
        return dedup_wide(stg, spec.key, names)
    return dedup_by_key(stg, spec.key, names)


def typed_columns(kept: DataFrame, spec: TableSpec, overrides: dict[str, Column] | None = None) -> list[Column]:
    """Every column of ``kept`` treated by its rule, with optional overrides."""
    overrides = overrides or {}
    return [overrides.get(c, typed_column(spec, c, r)).alias(c) for c, r in spec.columns if c in kept.columns]


def cleanse_suppliers(stg: DataFrame, load_ts=None) -> DataFrame:
    """Latest version per supplier (greatest raw ``updated_at``, NULL first)."""
    kept = deduplicate(stg, SUPPLIERS)
    return kept.select(*typed_columns(kept, SUPPLIERS), load_ts_column(load_ts).alias("load_dttm"))


def cleanse_departments(stg: DataFrame, load_ts=None) -> DataFrame:
    """One row per department with cleaned text."""
    kept = deduplicate(stg, DEPARTMENTS)
    return kept.select(*typed_columns(kept, DEPARTMENTS), load_ts_column(load_ts).alias("load_dttm"))


def cleanse_contracts(stg: DataFrame, load_ts=None, default_lead_days: int | None = None) -> DataFrame:
    """One row per contract; a missing lead time stays NULL unless
    ``default_lead_days`` is given."""
    kept = deduplicate(stg, CONTRACTS)
    overrides = {}
    if default_lead_days is not None:
        lead = typed_column(CONTRACTS, "agreed_lead_time_days", "int")
        overrides["agreed_lead_time_days"] = F.coalesce(lead, F.lit(default_lead_days))
    return kept.select(*typed_columns(kept, CONTRACTS, overrides), load_ts_column(load_ts).alias("load_dttm"))


def cleanse_receipts(stg: DataFrame, load_ts=None, null_as_false: bool = False, columns: str | None = None) -> DataFrame:
    """One row per receipt with ``is_rejected = qty_rejected > 0``; a NULL
    quantity gives a NULL flag unless ``null_as_false``.  ``columns`` limits what
    is read and returned, see :func:`deduplicate`."""
    kept = deduplicate(stg, RECEIPTS, columns)
    typed = kept.select(*typed_columns(kept, RECEIPTS))
    if columns is not None and "is_rejected" not in columns.split():
        return typed.select(*columns.split())
    flagged = typed.withColumn("is_rejected", reject_flag(F.col("qty_rejected"), null_as_false))
    return flagged.withColumn("load_dttm", load_ts_column(load_ts)) if columns is None else flagged.select(*columns.split())


def contract_statuses(stg_contracts: DataFrame, contract_match: str) -> DataFrame:
    """(_cid, _status) of the staged contract rows that order lines are paired
    with: every row, or for ``"exists"`` one per id, active if any row is."""
    known = stg_contracts.where(F.col("contract_id").isNotNull()).select(F.col("contract_id").alias("_cid"), F.col("status").alias("_status"))
    if contract_match == "join":
        return known
    active = F.max(F.col("_status") == F.lit(ACTIVE_CONTRACT_STATUS))
    return known.groupBy("_cid").agg(F.when(active, F.lit(ACTIVE_CONTRACT_STATUS)).alias("_status"))


def flag_lines(typed: DataFrame, stg_contracts: DataFrame, contract_match: str = "join") -> DataFrame:
    """Typed order lines with their ``contract_flag``.

    One left join: contract rows are few per id, so the planner broadcasts them
    when their measured size allows and the lines keep their partitioning on
    po_line_id.  Otherwise it is a sort-merge join whose hot partitions (a busy
    contract, or the NULL id of off-contract lines) adaptive execution splits."""
    statuses = contract_statuses(stg_contracts, contract_match)
    matched = typed.join(statuses, typed["contract_id"] == statuses["_cid"], "left")
    return matched.select(*typed.columns, contract_flag(F.col("contract_id"), F.col("_status")).alias("contract_flag"))


def cleanse_po_lines(
    stg_lines: DataFrame, stg_contracts: DataFrame, load_ts=None, contract_match: str = "join", columns: str | None = None
) -> DataFrame:
    """Deduplicated, typed order lines with their ``contract_flag``.

    ``contract_match="join"`` pairs each kept line with every staged contract
    row of its cleaned contract id, so a contract staged k times gives k rows.
    ``"exists"`` keeps each line once and marks it in contract when any staged
    row of that id is active.  The two agree when contract ids are unique.
    Contracts are compared on their raw id and raw status: a padded status is
    not active.  ``columns`` limits what is read and returned, see
    :func:`deduplicate`; without the flag, ``"exists"`` needs no contracts.
    """
    if contract_match not in ("join", "exists"):
        raise ValueError("contract_match must be 'join' or 'exists'")
    needed = columns
    if columns is not None and contract_match == "join":
        needed = f"{columns} contract_flag"
    kept = deduplicate(stg_lines, PO_LINES, needed)
    typed = kept.select(*typed_columns(kept, PO_LINES))
    if needed is None:
        return flag_lines(typed, stg_contracts, contract_match).withColumn("load_dttm", load_ts_column(load_ts))
    if "contract_flag" in needed.split():
        typed = flag_lines(typed, stg_contracts, contract_match)
    return typed.select(*columns.split())


def kept_lines(staged: Staged, load_ts=None, columns: str | None = None) -> DataFrame:
    """One row per order line, flagged by contract existence."""
    contracts = staged.contracts if columns is None or "contract_flag" in columns.split() else None
    return cleanse_po_lines(staged.po_lines, contracts, load_ts, contract_match="exists", columns=columns)


def line_rows(staged: Staged, load_ts=None, columns: str | None = None) -> DataFrame:
    """Order-line rows as the marts see them: multiplied by repeated contracts."""
    return cleanse_po_lines(staged.po_lines, staged.contracts, load_ts, contract_match="join", columns=columns)


# Jobs over a folder of staged Parquet tables, pinned load time; each stores
# its cleansed table and returns the stored copy.


def cleanse_suppliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "suppliers", cleanse_suppliers(read_staged(spark, tables_dir).suppliers))


def cleanse_departments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "departments", cleanse_departments(read_staged(spark, tables_dir).departments))


def cleanse_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "contracts", cleanse_contracts(read_staged(spark, tables_dir).contracts))


def cleanse_contracts_default_lead_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "contracts", cleanse_contracts(read_staged(spark, tables_dir).contracts, default_lead_days=0))


def cleanse_po_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "po_lines", line_rows(read_staged(spark, tables_dir)))


def cleanse_po_lines_exists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "po_lines", kept_lines(read_staged(spark, tables_dir)))


def cleanse_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "receipts_qc", cleanse_receipts(read_staged(spark, tables_dir).receipts_qc))


def cleanse_receipts_null_false_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persist(spark, "dds", "receipts_qc", cleanse_receipts(read_staged(spark, tables_dir).receipts_qc, null_as_false=True))


# Reference SQL (DuckDB) over the staged tables registered as views under their
# own names.  The survivor rule matches the Spark jobs exactly.

SQL_LOAD_TS = f"TIMESTAMP '{PINNED_LOAD_TS}'"


def _sql_clean(c: str) -> str:
    return f"NULLIF(trim(\"{c}\", ' '), '')"


def _sql_rule(c: str, rule: str) -> str:
    if rule == "raw":
        return f'"{c}"'
    if rule == "clean":
        return _sql_clean(c)
    kind = {"date": "DATE", "int": "INTEGER", "decimal": "DECIMAL(18,2)"}[rule]
    return f'CAST("{c}" AS {kind})'


def _sql_cleansed(spec: TableSpec, extra: str = "", overrides: dict[str, str] | None = None, columns: str | None = None) -> str:
    overrides = overrides or {}
    names = source_columns(spec, columns)
    dedup = sql_dedup(spec.name, spec.key, names, spec.version)
    cols = ", ".join(f'{overrides.get(c, _sql_rule(c, spec.rule(c)))} AS "{c}"' for c in names)
    return f"SELECT {cols}{extra}, {SQL_LOAD_TS} AS load_dttm FROM ({dedup}) AS k"


def _sql_receipts(columns: str | None = None, flag: str = 'CAST("qty_rejected" AS INTEGER) > 0') -> str:
    flagged = columns is None or "is_rejected" in columns.split()
    return _sql_cleansed(RECEIPTS, extra=f", ({flag}) AS is_rejected" if flagged else "", columns=columns)


CLEANSED_SUPPLIERS_SQL = _sql_cleansed(SUPPLIERS)
CLEANSED_DEPARTMENTS_SQL = _sql_cleansed(DEPARTMENTS)
CLEANSED_CONTRACTS_SQL = _sql_cleansed(CONTRACTS)
CLEANSED_CONTRACTS_DEFAULT_LEAD_SQL = _sql_cleansed(
    CONTRACTS, overrides={"agreed_lead_time_days": 'COALESCE(CAST("agreed_lead_time_days" AS INTEGER), 0)'}
)
CLEANSED_RECEIPTS_SQL = _sql_receipts()
CLEANSED_RECEIPTS_NULL_FALSE_SQL = _sql_receipts(flag='COALESCE(CAST("qty_rejected" AS INTEGER) > 0, false)')


def _sql_lines(contract_match: str, columns: str | None = None) -> str:
    """Order lines paired with every staged contract row of their cleaned id, or
    one row per line, flagged by the existence of an active staged contract row."""
    names = source_columns(PO_LINES, None if columns is None else f"{columns} contract_flag" if contract_match == "join" else columns)
    typed = ", ".join(f'{_sql_rule(c, PO_LINES.rule(c))} AS "{c}"' for c in names)
    source = f"(SELECT {typed} FROM ({sql_dedup('po_lines', PO_LINES.key, names)}) AS k) AS l"
    cols = ", ".join(f'l."{c}"' for c in names)
    if "contract_id" not in names:
        return f"SELECT {cols} FROM {source}"
    if contract_match == "join":
        active = f"c.status = '{ACTIVE_CONTRACT_STATUS}'"
        source += " LEFT JOIN contracts AS c ON c.contract_id = l.contract_id"
    else:
        active = f"EXISTS (SELECT 1 FROM contracts AS c WHERE c.contract_id = l.contract_id AND c.status = '{ACTIVE_CONTRACT_STATUS}')"
    flag = f"CASE WHEN l.contract_id IS NULL THEN 'no_contract' WHEN {active} THEN 'in_contract' ELSE 'expired' END"
    return f"SELECT {cols}, {flag} AS contract_flag, {SQL_LOAD_TS} AS load_dttm FROM {source}"


LINE_ROWS_SQL = _sql_lines("join")
KEPT_LINES_SQL = _sql_lines("exists")


def with_cleansed(body: str, *ctes: str, lines: str | None = None, receipts: str | None = None) -> str:
    """Prefix a query with CTEs naming every cleansed table, then ``ctes``
    (each ``name AS (...)``).  ``lines`` and ``receipts`` name the columns that
    the job reads of these tables, where it does not read all."""
    named = [
        "kept_suppliers AS (" + CLEANSED_SUPPLIERS_SQL + ")",
        "kept_departments AS (" + CLEANSED_DEPARTMENTS_SQL + ")",
        "kept_contracts AS (" + CLEANSED_CONTRACTS_SQL + ")",
        "kept_receipts AS (" + _sql_receipts(receipts) + ")",
        "kept_lines AS (" + _sql_lines("exists", lines) + ")",
        "line_rows AS (" + _sql_lines("join", lines) + ")",
        *ctes,
    ]
    return "WITH " + ", ".join(named) + " " + body
