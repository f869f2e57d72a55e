"""Staging, export round trip and the run-safe refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from table_rows import assert_same_rows, rows_of

from supplyscope.plans import pipeline as P
from supplyscope.plans.cleanse import PINNED_LOAD_TS
from supplyscope.sources import csv
from supplyscope.sources.csv import read_csv_export
from supplyscope.sources.specs import PO_LINES, SPECS_BY_NAME
from supplyscope.sources.tables import TableStore, read_staged


def test_csv_roundtrip_keeps_every_value(spark, odd_dir):
    assert_same_rows(P.csv_roundtrip_job(spark, odd_dir), P.CSV_ROUNDTRIP_SQL, odd_dir)


def test_cleanse_all_and_marts_counts(spark, tiny_dir):
    assert_same_rows(P.cleanse_all_job(spark, tiny_dir), P.CLEANSE_ALL_SQL, tiny_dir)
    assert_same_rows(P.build_marts_job(spark, tiny_dir), P.BUILD_MARTS_SQL, tiny_dir)


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_quoted_empty_differs_from_unquoted_empty(spark, scratch):
    path = os.path.join(scratch, "departments.csv")
    _write(path, 'dept_id,dept_name,plant,cost_center,manager,status\r\nD1,,"",x,"a\nb", y \r\n')
    (row,) = read_csv_export(spark, path, SPECS_BY_NAME["departments"]).collect()
    assert row.dept_name is None and row.plant == "" and row.manager == "a\nb" and row.status == " y "


def test_ragged_row_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "departments.csv")
    _write(path, "dept_id,dept_name,plant,cost_center,manager,status\nD1,a,b\n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, SPECS_BY_NAME["departments"]).collect()


def test_absent_files_are_skipped_and_tables_kept(spark, tiny_dir, scratch):
    exports = os.path.join(scratch, "exports")
    staged = read_staged(spark, tiny_dir)
    P.export_tables({"departments": staged.departments}, exports)
    store = TableStore(spark, os.path.join(scratch, "wh"))
    first = {r.table_name: (r.loaded, r.row_count) for r in P.stage_all(spark, exports, store).collect()}
    assert first["departments"] == (True, staged.departments.count())
    assert first["suppliers"] == (False, 0)
    P.export_tables({"suppliers": staged.suppliers}, os.path.join(scratch, "exports2"))
    second = {r.table_name: (r.loaded, r.row_count) for r in P.stage_all(spark, os.path.join(scratch, "exports2"), store).collect()}
    assert second["departments"] == (False, first["departments"][1])
    assert second["suppliers"] == (True, staged.suppliers.count())


def test_full_refresh_stamps_one_load_time_and_survives_a_bad_run(spark, tiny_dir, scratch):
    staged = read_staged(spark, tiny_dir)
    good = os.path.join(scratch, "good")
    P.export_tables(dict(staged.items()), good)
    store = TableStore(spark, os.path.join(scratch, "wh"))
    before = rows_of(P.full_refresh(spark, good, store, PINNED_LOAD_TS))
    assert len(before) == 16
    assert P.stored_load_times(store).count() == 1
    marts_before = rows_of(store.read("dm", "supplier_delay"))
    bad = os.path.join(scratch, "bad")
    tables = dict(staged.items())
    # A made-up impossible date placed in every receipt, so cleansing must fail.
    tables["receipts_qc"] = tables["receipts_qc"].withColumn("receipt_date", tables["receipts_qc"]["receipt_date"].substr(1, 7))
    P.export_tables(tables, bad)
    with pytest.raises(Exception):
        P.full_refresh(spark, bad, store, PINNED_LOAD_TS)
    assert rows_of(store.read("dm", "supplier_delay")) == marts_before
    assert rows_of(P.full_refresh(spark, good, store, PINNED_LOAD_TS)) == before


def test_marts_are_stored_in_report_order(spark, tiny_dir):
    P.build_marts_job(spark, tiny_dir)
    from supplyscope.plans.marts import supplier_delay_job

    shares = [r.delayed_share_pct for r in supplier_delay_job(spark, tiny_dir).collect()]
    assert shares == sorted(shares, key=lambda v: (v is not None, v), reverse=True)


def _lines_in_one_task(spark, n: int):
    """Made-up order lines whose item names hold line breaks and quotes."""
    names = [F.col("id").cast("string").alias(c) if c != "item_name" else F.concat(F.lit('a "b"\n,'), "id").alias(c) for c in PO_LINES.column_names]
    return spark.range(0, n, 1, 1).select(*names)


def test_an_export_is_cut_into_files_that_one_task_can_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    lines = _lines_in_one_task(spark, 35)
    back = P.csv_roundtrip(lines, os.path.join(scratch, "po_lines.csv"))
    assert len(back.inputFiles()) == 4
    assert rows_of(back) == rows_of(lines)


def test_staging_reads_every_file_of_an_export(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    folder = os.path.join(scratch, "exports")
    P.export_tables({"po_lines": _lines_in_one_task(spark, 35)}, folder)
    assert sum(name.endswith(".csv") for name in os.listdir(os.path.join(folder, "po_lines.csv"))) == 4
    counts = {r.table_name: (r.loaded, r.row_count) for r in P.stage_all(spark, folder, TableStore(spark, os.path.join(scratch, "store"))).collect()}
    assert counts["po_lines"] == (True, 35)
    assert counts["suppliers"] == (False, 0)


def test_compressed_exports_are_staged_alike(spark, tiny_dir, scratch):
    lines = read_staged(spark, tiny_dir).po_lines
    P.export_tables({"po_lines": lines}, scratch, compression="gzip")
    files = [name for name in os.listdir(os.path.join(scratch, "po_lines.csv")) if name.startswith("part-")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert rows_of(read_csv_export(spark, os.path.join(scratch, "po_lines.csv"), PO_LINES)) == rows_of(lines.replace("", None))
