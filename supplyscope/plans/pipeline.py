"""The end-to-end load: CSV exports to staging, cleansed tables, marts.

All layers live in one :class:`~supplyscope.sources.tables.TableStore`
(``stg``, ``dds``, ``dm``).  A full refresh writes every table of every layer
to the fresh folder of its load, each layer read back from the stored one before,
and makes them live together after the last mart is written.  A failure
at any step therefore raises and leaves every table of the previous
successful run readable and complete; a rerun replaces, never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.plans.cleanse import (
    cleanse_contracts,
    cleanse_departments,
    cleanse_po_lines,
    cleanse_receipts,
    cleanse_suppliers,
    now_load_ts,
)
from supplyscope.plans.marts import STORED_MARTS_SQL, build_all_marts
from supplyscope.sources.csv import read_csv_export, try_read_csv_export, write_csv_export
from supplyscope.sources.specs import ALL_SPECS, PO_LINES
from supplyscope.sources.tables import PendingWrites, TableStore

# Names under which the cleansed tables and marts are reported.
CLEANSED_NAMES = {
    "suppliers": "cleanse_suppliers",
    "departments": "cleanse_departments",
    "contracts": "cleanse_contracts",
    "po_lines": "cleanse_po_lines",
    "receipts_qc": "cleanse_receipts",
}
MART_NAMES = (
    "supplier_delay",
    "supplier_rejects",
    "supplier_reject_reasons",
    "contract_share",
    "no_contract_suppliers",
    "no_contract_depts",
)

def stored_counts(store: TableStore, tables: list[tuple[str, str, str]]) -> DataFrame:
    """(layer, table_name, row_count) of stored tables, as one lazy query:
    ``tables`` holds (layer, stored name, reported name)."""
    out = None
    for layer, stored, reported in tables:
        one = store.read(layer, stored).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(reported).alias("table_name"), F.col("row_count").cast("bigint")
        )
        out = one if out is None else out.unionByName(one)
    return out


def _stage(pending: PendingWrites, data_dir: str, delimiter: str, encoding: str, multiline: bool) -> list[tuple[str, bool]]:
    spark = pending.store.spark
    loaded = []
    to_write = {}
    for spec in ALL_SPECS:
        path = f"{data_dir.rstrip('/')}/{spec.name}.csv"
        df = try_read_csv_export(spark, path, spec, delimiter=delimiter, encoding=encoding, multiline=multiline)
        if df is not None:
            to_write[spec.name] = df
        elif not pending.store.exists("stg", spec.name):
            to_write[spec.name] = spark.createDataFrame([], spec.staging_schema)
        loaded.append((spec.name, df is not None))
    pending.write_all("stg", to_write)
    return loaded


def stage_all(
    spark: SparkSession, data_dir: str, store: TableStore, delimiter: str = ",", encoding: str = "utf-8", multiline: bool = True
) -> DataFrame:
    """Load ``<name>.csv`` of every entity into the ``stg`` layer.

    A present file replaces its staging table; an absent file is skipped with
    a warning and leaves the table as it was (empty on a first run).  Returns
    (table_name, loaded, row_count) per table.
    """
    pending = store.begin()
    loaded = _stage(pending, data_dir, delimiter, encoding, multiline)
    pending.commit()
    flags = spark.createDataFrame(loaded, "table_name string, loaded boolean")
    counts = stored_counts(store, [("stg", name, name) for name, _ in loaded]).drop("layer")
    return flags.join(counts, "table_name").select("table_name", "loaded", "row_count")


def _cleanse(pending: PendingWrites, load_ts) -> None:
    stg = {spec.name: pending.read("stg", spec.name) for spec in ALL_SPECS}
    tables = {
        "suppliers": cleanse_suppliers(stg["suppliers"], load_ts),
        "departments": cleanse_departments(stg["departments"], load_ts),
        "contracts": cleanse_contracts(stg["contracts"], load_ts),
        "po_lines": cleanse_po_lines(stg["po_lines"], stg["contracts"], load_ts),
        "receipts_qc": cleanse_receipts(stg["receipts_qc"], load_ts),
    }
    pending.write_all("dds", tables)
    # Later batches flag order lines against all contract rows staged so far.
    contract_rows = stg["contracts"].select("contract_id", "status", F.lit("full refresh").alias("batch"))
    pending.write("dds_inputs", "contract_rows", contract_rows)


def _marts(pending: PendingWrites) -> None:
    def keep(name: str, df: DataFrame) -> DataFrame:
        # The shared fact tables are written once with the run; all six
        # marts then read them instead of shuffling lines and receipts again.
        pending.write("dm_facts", name, df)
        return pending.read("dm_facts", name)

    marts = build_all_marts(
        pending.read("dds", "po_lines"),
        pending.read("dds", "receipts_qc"),
        pending.read("dds", "suppliers"),
        pending.read("dds", "departments"),
        keep=keep,
    )
    pending.write_all("dm", marts)


def cleanse_all(spark: SparkSession, store: TableStore, load_ts=None) -> DataFrame:
    """Replace the five cleansed tables from the stored staging tables, all
    stamped with one ``load_ts``.  A cast failure in any table raises and
    leaves the earlier cleansed tables unchanged."""
    load_ts = load_ts or now_load_ts()
    pending = store.begin()
    _cleanse(pending, load_ts)
    pending.commit()
    return stored_counts(store, [("dds", n, CLEANSED_NAMES[n]) for n in CLEANSED_NAMES]).drop("layer")


def build_marts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Replace the six marts from the stored cleansed tables, each stored in its
    report order."""
    pending = store.begin()
    _marts(pending)
    pending.commit()
    return stored_counts(store, [("dm", n, n) for n in MART_NAMES]).drop("layer")


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    load_ts=None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multiline: bool = True,
) -> DataFrame:
    """Staging, cleansing and marts in one run with one load time.

    Returns (layer, table_name, row_count) for the 16 stored tables.
    """
    load_ts = load_ts or now_load_ts()
    pending = store.begin()
    _stage(pending, data_dir, delimiter, encoding, multiline)
    _cleanse(pending, load_ts)
    _marts(pending)
    pending.commit()
    tables = [("stg", spec.name, spec.name) for spec in ALL_SPECS]
    tables += [("dds", n, CLEANSED_NAMES[n]) for n in CLEANSED_NAMES]
    tables += [("dm", n, n) for n in MART_NAMES]
    return stored_counts(store, tables)


def csv_roundtrip(po_lines: DataFrame, folder: str) -> DataFrame:
    """Write order lines as a CSV export into ``folder`` and read them back by
    the staging rules; every value survives except '' (read back as NULL)."""
    spark = po_lines.sparkSession
    write_csv_export(po_lines.select(*PO_LINES.column_names), folder)
    return read_csv_export(spark, folder, PO_LINES)


def csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from supplyscope.session import fresh_folder
    from supplyscope.sources.tables import read_staged

    return csv_roundtrip(read_staged(spark, tables_dir).po_lines, fresh_folder(spark, "csv-export") + "/po_lines.csv")


def export_tables(tables: dict[str, DataFrame], data_dir: str, compression: str = "none") -> None:
    """Write each table as ``<data_dir>/<name>.csv`` in the export format.  Plain
    exports are many times larger than the tables; ``"gzip"`` makes them as small."""
    for name, df in tables.items():
        write_csv_export(df, f"{data_dir.rstrip('/')}/{name}.csv", compression=compression)


def stored_load_times(store: TableStore) -> DataFrame:
    """Distinct ``load_dttm`` values across the stored cleansed tables."""
    out = None
    for name in CLEANSED_NAMES:
        d = store.read("dds", name).select("load_dttm").distinct()
        out = d if out is None else out.unionByName(d)
    return out.distinct().select(F.col("load_dttm"))


def stage_parquet(store: TableStore, staged) -> None:
    """Load staged tables that arrive as all-text Parquet into ``stg``."""
    pending = store.begin()
    pending.write_all("stg", dict(staged.items()))
    pending.commit()


def cleanse_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the Parquet exports into a fresh store and cleanse them all."""
    from supplyscope.plans.cleanse import PINNED_LOAD_TS
    from supplyscope.session import fresh_folder
    from supplyscope.sources.tables import read_staged

    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    stage_parquet(store, read_staged(spark, tables_dir))
    return cleanse_all(spark, store, PINNED_LOAD_TS)


def build_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, cleanse and build the six marts in a fresh store."""
    from supplyscope.plans.cleanse import PINNED_LOAD_TS
    from supplyscope.session import fresh_folder
    from supplyscope.sources.tables import read_staged

    store = TableStore(spark, fresh_folder(spark, "warehouse"))
    stage_parquet(store, read_staged(spark, tables_dir))
    cleanse_all(spark, store, PINNED_LOAD_TS)
    return build_marts(spark, store)


# Reference SQL (DuckDB) over the staged tables.


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _cleansed_counts_sql() -> list[tuple[str, str]]:
    from supplyscope.plans import cleanse as C

    return [
        ("cleanse_suppliers", C.CLEANSED_SUPPLIERS_SQL),
        ("cleanse_departments", C.CLEANSED_DEPARTMENTS_SQL),
        ("cleanse_contracts", C.CLEANSED_CONTRACTS_SQL),
        ("cleanse_po_lines", C.LINE_ROWS_SQL),
        ("cleanse_receipts", C.CLEANSED_RECEIPTS_SQL),
    ]


CLEANSE_ALL_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, {_count_of(q)} AS row_count" for n, q in _cleansed_counts_sql())
BUILD_MARTS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, {_count_of(q)} AS row_count" for n, q in STORED_MARTS_SQL.items())
FULL_REFRESH_SQL = " UNION ALL ".join(
    [f"SELECT 'stg' AS layer, '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS row_count" for s in ALL_SPECS]
    + [f"SELECT 'dds', '{n}', {_count_of(q)}" for n, q in _cleansed_counts_sql()]
    + [f"SELECT 'dm', '{n}', {_count_of(q)}" for n, q in STORED_MARTS_SQL.items()]
)
STAGE_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, true AS loaded, (SELECT count(*) FROM {s.name}) AS row_count" for s in ALL_SPECS
)
CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(f"NULLIF(\"{c}\", '') AS \"{c}\"" for c in PO_LINES.column_names) + " FROM po_lines"
