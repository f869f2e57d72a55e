"""Bring stored tables and marts up to date with one more batch of exports.

The outcome is that of a full refresh over all batches, but the work follows the
batch: only its rows are cleansed, only order lines that it touches are flagged
and joined with receipts again, and only the marts' rows of suppliers behind such
lines are computed anew.  Everything else is copied from the stored tables.  Only
where a batch touches a large share of the lines are the facts of all lines joined
again, from the stored cleansed tables, as that moves fewer rows.

What a batch touches:

* an order line, if the batch holds the line, a receipt of it, or a row of the
  contract that it cites;
* a supplier, if a touched line is or was theirs, or the batch holds their record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.plans.cleanse import (
    cleanse_contracts,
    cleanse_departments,
    cleanse_receipts,
    deduplicate,
    flag_lines,
    load_ts_column,
    now_load_ts,
    typed_columns,
)
from supplyscope.plans.history import merge_supplier_versions, part_replaced, replace_rows, with_files
from supplyscope.plans.marts import REPORT_ORDER, in_report_order, line_receipt_facts, marts_from_facts, spend_facts
from supplyscope.session import stored
from supplyscope.sources.csv import try_read_csv_export
from supplyscope.sources.specs import ALL_SPECS, PO_LINES
from supplyscope.sources.tables import PendingWrites, TableStore

#: The share of touched order lines above which the facts of all lines are made anew.
MOST_TOUCHED = 0.1


def _among(rows: DataFrame, column: str, keys: DataFrame, kind: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is (or with ``left_anti`` is not) in ``keys``, NULL included."""
    names = keys.select(F.col(keys.columns[0]).alias("_key"))
    return rows.join(names, F.col(column).eqNullSafe(F.col("_key")), kind)


def _distinct(name: str, *columns: DataFrame) -> DataFrame:
    """The different values of several one-column tables, stored for reuse."""
    return stored(reduce(DataFrame.union, columns).distinct(), name)


def _merge_lines(pending: PendingWrites, batch: dict[str, DataFrame], name: str, load_ts) -> DataFrame:
    """Write the cleansed lines after the batch; returns those that were cleansed
    or flagged again."""
    contract_rows = pending.read("dds_inputs", "contract_rows")
    before = contract_rows.where(F.col("batch") == name)
    contract_rows = contract_rows.where(F.col("batch") != name).unionByName(
        batch["contracts"].select("contract_id", "status", F.lit(name).alias("batch"))
    )
    cited = _distinct("touched-contracts", batch["contracts"].select("contract_id"), before.select("contract_id"))
    pending.write("dds_inputs", "contract_rows", contract_rows)

    old, cited = with_files(pending.read("dds", "po_lines")), cited.where("contract_id IS NOT NULL")
    kept = deduplicate(batch["po_lines"], PO_LINES)
    incoming = stored(kept.select(*typed_columns(kept, PO_LINES)), "incoming-lines")
    # Contract rows repeat a line; one copy is enough to flag it again.
    again = _among(_among(old, "contract_id", cited), "po_line_id", incoming.select("po_line_id"), "left_anti")
    typed = incoming.unionByName(again.select(incoming.columns).dropDuplicates(["po_line_id"]))
    flagged = flag_lines(typed, pending.read("dds_inputs", "contract_rows")).withColumn("load_dttm", load_ts_column(load_ts))
    flagged = stored(flagged, "flagged-lines")
    # Lines that cite a touched contract are replaced or flagged again, all of them.
    kept, _ = part_replaced(_among(old, "contract_id", cited, "left_anti"), "po_line_id", incoming)
    pending.write("dds", "po_lines", kept.unionByName(flagged.select(kept.columns)))
    return flagged


def apply_batch(store: TableStore, batch: dict[str, DataFrame], name: str, load_ts=None) -> None:
    """Merge staged rows of one batch into the stored cleansed tables and marts.

    ``batch`` holds staged tables by name; a table without new rows may be left
    out.  ``name`` identifies the batch: applying it again replaces what it brought
    before, so nothing changes.  Suppliers keep their latest version; a row of any
    other table replaces the stored row of its key.  All tables go live together at
    the end, so a failure leaves the earlier ones as they were.
    """
    load_ts = load_ts or now_load_ts()
    batch = {spec.name: batch.get(spec.name, store.spark.createDataFrame([], spec.staging_schema)) for spec in ALL_SPECS}
    pending = store.begin()
    old = {n: store.read("dds", n) for n in ("suppliers", "departments", "contracts", "po_lines", "receipts_qc")}

    pending.write("dds", "suppliers", merge_supplier_versions(old["suppliers"], batch["suppliers"], load_ts))
    pending.write("dds", "departments", replace_rows(old["departments"], "dept_id", cleanse_departments(batch["departments"], load_ts)))
    pending.write("dds", "contracts", replace_rows(old["contracts"], "contract_id", cleanse_contracts(batch["contracts"], load_ts)))
    receipts = stored(cleanse_receipts(batch["receipts_qc"], load_ts), "incoming-receipts")
    kept, replaced = part_replaced(old["receipts_qc"], "receipt_id", receipts, "po_line_id")
    pending.write("dds", "receipts_qc", kept.unionByName(receipts.select(kept.columns)))
    relined = _merge_lines(pending, batch, name, load_ts)

    touched = _distinct("touched-lines", relined.select("po_line_id"), receipts.select("po_line_id"), replaced.select("po_line_id"))
    lines, all_receipts = pending.read("dds", "po_lines"), pending.read("dds", "receipts_qc")
    if touched.count() > MOST_TOUCHED * lines.count():
        new_facts = line_receipt_facts(lines, all_receipts)
    else:
        # Lines without an id have no facts; a plain join leaves rows where the facts need them.
        ids = touched.where("po_line_id IS NOT NULL")
        new_facts = line_receipt_facts(*[t.join(ids, "po_line_id", "left_semi") for t in (lines, all_receipts)])
        new_facts = store.read("dm_facts", "line_receipt_facts").join(ids, "po_line_id", "left_anti").unionByName(new_facts)
    pending.write("dm_facts", "line_receipt_facts", new_facts)

    # Touched lines that were not written anew have the supplier they had.
    owners = [_among(old["po_lines"], "po_line_id", touched).select("supplier_id"), relined.select("supplier_id")]
    suppliers = _distinct("touched-suppliers", *owners, batch["suppliers"].select("supplier_id"))
    old_spend = store.read("dm_facts", "spend_facts")
    new_spend = spend_facts(_among(lines, "supplier_id", suppliers))
    pending.write("dm_facts", "spend_facts", _among(old_spend, "supplier_id", suppliers, "left_anti").unionByName(new_spend))

    facts, spend = pending.read("dm_facts", "line_receipt_facts"), pending.read("dm_facts", "spend_facts")
    names = pending.read("dds", "suppliers"), pending.read("dds", "departments")
    whole = marts_from_facts(facts, spend, *names)
    partial = marts_from_facts(_among(facts, "supplier_id", suppliers), _among(spend, "supplier_id", suppliers), *names)
    marts = {}
    for mart in REPORT_ORDER:
        if "supplier_id" in whole[mart].columns:
            kept = _among(store.read("dm", mart), "supplier_id", suppliers, "left_anti")
            marts[mart] = in_report_order(kept.unionByName(partial[mart]), mart)
        else:
            marts[mart] = whole[mart]
    pending.write_all("dm", marts)
    pending.commit()


def apply_export(spark: SparkSession, data_dir: str, store: TableStore, load_ts=None, name: str | None = None) -> None:
    """Merge a folder of CSV exports; an absent file means no new rows.  The batch
    is known by its folder unless it has a ``name``."""
    found = {spec.name: try_read_csv_export(spark, f"{data_dir.rstrip('/')}/{spec.name}.csv", spec) for spec in ALL_SPECS}
    apply_batch(store, {n: df for n, df in found.items() if df is not None}, name or data_dir.rstrip("/"), load_ts)


def mart_values(store: TableStore) -> DataFrame:
    """The six stored marts in long form: a row per mart row and numeric column."""
    rows = []
    for mart, (_, keys) in REPORT_ORDER.items():
        table = store.read("dm", mart)
        numbers = [c for c, kind in table.dtypes if kind != "string"]
        ids = [F.lit(mart).alias("table_name"), F.col(keys[0]).alias("group_id"), F.col("reject_reason") if "reject_reason" in keys else F.lit(None).cast("string").alias("reject_reason")]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(28,2)").alias("value")) for c in numbers]))
        rows.append(table.select(*ids, values.alias("one")).select("table_name", "group_id", "reject_reason", "one.measure", "one.value"))
    return reduce(DataFrame.unionByName, rows)
