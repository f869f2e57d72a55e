"""Supplier history and incremental loads into stored cleansed tables.

Merges and appends work on a :class:`~supplyscope.sources.tables.TableStore`
table: what is new is written apart and goes live when it is whole, so a stopped
load leaves the previous table intact and can simply be repeated.  Every operation is idempotent: applying the same batch twice
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.functions.casts import strict_date
from supplyscope.functions.text import clean_text
from supplyscope.operators.dedup import MOST_REPEATED, dedup_by_key, sql_dedup
from supplyscope.plans.cleanse import cleanse_po_lines, cleanse_receipts, cleanse_suppliers
from supplyscope.session import stored
from supplyscope.sources.specs import RECEIPTS, SUPPLIERS
from supplyscope.sources.tables import TableStore, persist, read_staged


def supplier_history(stg_suppliers: DataFrame) -> DataFrame:
    """Supplier versions as validity intervals.

    One row per distinct (supplier, raw ``updated_at``); undated versions are
    left out because they cannot be placed in time.  A version is valid from
    its update date until the next later version of the same supplier.
    """
    dated = stg_suppliers.where(F.col("supplier_id").isNotNull() & F.col("updated_at").isNotNull())
    kept = dedup_by_key(dated, ["supplier_id", "updated_at"], SUPPLIERS.column_names)
    versions = kept.select(
        "supplier_id",
        strict_date(F.col("updated_at"), "suppliers.updated_at").alias("valid_from"),
        clean_text("supplier_name").alias("supplier_name"),
        clean_text("inn").alias("inn"),
        clean_text("status").alias("status"),
        clean_text("payment_terms").alias("payment_terms"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("supplier_id").orderBy("valid_from"))
    return versions.select(
        "supplier_id",
        "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "supplier_name",
        "inn",
        "status",
        "payment_terms",
    )


def supplier_history_scd2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the supplier history table; return the stored table."""
    return persist(spark, "dds", "supplier_history", supplier_history(read_staged(spark, tables_dir).suppliers))


def merge_supplier_versions(target: DataFrame, batch_staged: DataFrame, load_ts=None) -> DataFrame:
    """The cleansed supplier table after merging a staged batch.

    Per supplier the version with the greatest ``updated_at`` (NULL highest)
    wins among the stored row and the batch rows; on equal dates the batch
    wins, so re-applying a batch changes nothing.  Suppliers absent from the
    batch keep their stored row; new suppliers are inserted.
    """
    incoming = cleanse_suppliers(batch_staged, load_ts)
    cols = target.columns
    both = target.select(*cols, F.lit(0).alias("_src")).unionByName(incoming.select(*cols, F.lit(1).alias("_src")))
    rank = F.struct(
        F.col("updated_at").isNull().alias("_undated"),
        F.col("updated_at").alias("_version"),
        F.col("_src"),
        *[F.col(c) for c in cols],
    )
    return both.groupBy("supplier_id").agg(F.max(rank).alias("_w")).select(*[F.col(f"_w.{c}").alias(c) for c in cols])


def upsert_suppliers(store: TableStore, batch_staged: DataFrame, load_ts=None, layer: str = "dds", table: str = "suppliers") -> DataFrame:
    """Merge a staged supplier batch into the stored cleansed table in place."""
    if store.exists(layer, table):
        merged = merge_supplier_versions(store.read(layer, table), batch_staged, load_ts)
    else:
        merged = cleanse_suppliers(batch_staged, load_ts)
    store.replace_layer(layer, {table: merged})
    return store.read(layer, table)


def replace_rows(table: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """``table`` with the rows of every ``key`` value that ``rows`` holds replaced by them."""
    known = rows.select(F.col(key).alias("_key")).distinct()
    return table.join(known, F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(rows.select(table.columns))


def with_files(table: DataFrame) -> DataFrame:
    """A table as read from its files, with a number for the file of each row."""
    return table.withColumn("_file", F.xxhash64(F.input_file_name()))


def part_replaced(table: DataFrame, key: str, rows: DataFrame, *also: str) -> tuple[DataFrame, DataFrame]:
    """The rows of a large stored table whose ``key`` is not in ``rows``, and the
    key and ``also`` columns of all others.

    Only keys move to be compared.  A file whose rows are all replaced, as those of a
    batch that is applied again, is left out whole.  Elsewhere the hashes of replaced
    keys go to every task, and rows that share one are compared by key.  Where very
    many are replaced one by one, all rows move.  ``table`` comes from its files or
    from :func:`with_files`."""
    filed = table if "_file" in table.columns else with_files(table)
    keys, same = rows.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key"))
    replaced = stored(filed.select(key, *also, "_file").join(keys, same, "left_semi"), "replaced-keys")
    hits = replaced.groupBy("_file").agg(F.count(F.lit(1)).alias("_hits"))
    held = filed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    whole = F.broadcast(stored(held.join(hits, "_file").where("_rows = _hits").select("_file"), "replaced-files"))
    single = stored(replaced.join(whole, "_file", "left_anti").select(F.xxhash64(key).alias("_hash")).distinct(), "replaced-hashes")
    rest = filed.join(whole, "_file", "left_anti").drop("_file")
    if single.count() > MOST_REPEATED:
        return rest.join(keys, same, "left_anti"), replaced.drop("_file")
    single, alike = F.broadcast(single), F.xxhash64(key) == F.col("_hash")
    kept = rest.join(single, alike, "left_anti").unionByName(rest.join(single, alike, "left_semi").join(keys, same, "left_anti"))
    return kept, replaced.drop("_file")


def upsert_po_lines(
    store: TableStore, batch_staged: DataFrame, stg_contracts: DataFrame, load_ts=None, layer: str = "dds", table: str = "po_lines"
) -> DataFrame:
    """Merge a staged batch of order lines into the stored cleansed lines by
    line id; contract flags are tested against all staged contracts.

    Only the batch is cleansed and shuffled; stored rows are copied past it.
    Applying a batch again changes nothing."""
    merged = cleanse_po_lines(batch_staged, stg_contracts, load_ts, contract_match="exists")
    if store.exists(layer, table):
        merged = stored(merged, "line-batch")
        kept, _ = part_replaced(store.read(layer, table), "po_line_id", merged)
        merged = kept.unionByName(merged.select(kept.columns))
    store.replace_layer(layer, {table: merged})
    return store.read(layer, table)


def new_receipts(target: DataFrame | None, batches: DataFrame, batch_col: str | None = None, load_ts=None) -> DataFrame:
    """Cleansed receipts of ``batches`` whose id is not stored yet.

    With ``batch_col`` the input holds several batches; the result equals
    applying them one after another in ``batch_col`` order: an id takes its
    row from the earliest batch that holds it.
    """
    if batch_col is None:
        first = batches
    else:
        earliest = batches.groupBy("receipt_id").agg(F.min(batch_col).alias("_first"))
        first = batches.join(earliest, (batches["receipt_id"].eqNullSafe(earliest["receipt_id"])) & batches[batch_col].eqNullSafe(earliest["_first"]), "left_semi")
    fresh = cleanse_receipts(first.select(*RECEIPTS.column_names), load_ts)
    if target is None:
        return fresh
    return fresh.join(target.select("receipt_id"), fresh["receipt_id"].eqNullSafe(target["receipt_id"]), "left_anti")


def append_daily_receipts(store: TableStore, staged: DataFrame, load_ts=None, layer: str = "dds", table: str = "receipts_qc") -> list[str]:
    """Append the unseen receipts of every receipt date as a batch of its own,
    in date order; returns the dates that added rows.

    An id takes its row from the earliest date that holds it.  A run that
    stopped after any batch is continued by applying that batch, or all of
    them, again: stored ids are never added twice."""
    target = store.read(layer, table) if store.exists(layer, table) else None
    return store.append_batches(layer, table, new_receipts(target, staged, "receipt_date", load_ts), F.col("receipt_date"))


# Reference SQL (DuckDB) over the staged tables.

SUPPLIER_HISTORY_SCD2_SQL = (
    "SELECT supplier_id, CAST(updated_at AS DATE) AS valid_from, "
    "lead(CAST(updated_at AS DATE)) OVER (PARTITION BY supplier_id ORDER BY CAST(updated_at AS DATE)) AS valid_to, "
    "lead(CAST(updated_at AS DATE)) OVER (PARTITION BY supplier_id ORDER BY CAST(updated_at AS DATE)) IS NULL AS is_current, "
    "NULLIF(trim(supplier_name, ' '), '') AS supplier_name, NULLIF(trim(inn, ' '), '') AS inn, "
    "NULLIF(trim(status, ' '), '') AS status, NULLIF(trim(payment_terms, ' '), '') AS payment_terms FROM ("
    + sql_dedup(
        "(SELECT * FROM suppliers WHERE supplier_id IS NOT NULL AND updated_at IS NOT NULL)",
        ["supplier_id", "updated_at"],
        SUPPLIERS.column_names,
    )
    + ")"
)
