"""Supplier history against reference SQL; merges on small made-up batches."""

from __future__ import annotations

import os

from table_rows import assert_same_rows, rows_of

from supplyscope.plans import history as H
from supplyscope.sources.specs import SPECS_BY_NAME
from supplyscope.sources.tables import TableStore


def test_supplier_history_matches_reference(spark, odd_dir):
    assert_same_rows(H.supplier_history_scd2_job(spark, odd_dir), H.SUPPLIER_HISTORY_SCD2_SQL, odd_dir)


def _suppliers(spark, rows):
    return spark.createDataFrame(rows, SPECS_BY_NAME["suppliers"].staging_schema)


def _row(sid, name, updated):
    return (sid, name, "7701", None, None, None, None, "Действующий", None, "2024-01-01", updated)


def test_supplier_merge_keeps_latest_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    H.upsert_suppliers(store, _suppliers(spark, [_row("S1", "old", "2025-01-01"), _row("S2", "two", "2025-02-01")]))
    batch = _suppliers(spark, [_row("S1", " new ", "2025-11-01"), _row("S3", "three", None), _row("S2", "older", "2024-12-01")])
    first = rows_of(H.upsert_suppliers(store, batch).select("supplier_id", "supplier_name"))
    again = rows_of(H.upsert_suppliers(store, batch).select("supplier_id", "supplier_name"))
    assert first == again == [("S1", "new"), ("S2", "two"), ("S3", "three")]


def test_receipt_append_repeats_without_duplicates(spark, scratch):
    spec = SPECS_BY_NAME["receipts_qc"]
    day1 = spark.createDataFrame([("R1", "P", "L1", "2025-01-01", "W", "5", "5", "0", None)] * 2, spec.staging_schema)
    day2 = spark.createDataFrame(
        [("R2", "P", "L1", "2025-01-02", "W", "3", "2", "1", "x"), ("R1", "P", "L1", "2025-01-02", "W", "9", "9", "0", None)],
        spec.staging_schema,
    )
    store = TableStore(spark, scratch)
    assert H.append_daily_receipts(store, day1) == ["2025-01-01"]
    assert H.append_daily_receipts(store, day2) == ["2025-01-02"]
    assert H.append_daily_receipts(store, day2) == []
    got = rows_of(store.read("dds", "receipts_qc").select("receipt_id", "qty_received"))
    assert got == [("R1", 5), ("R2", 3)]
    other = TableStore(spark, scratch + "-catch-up")
    assert H.append_daily_receipts(other, day1.unionByName(day2)) == ["2025-01-01", "2025-01-02"]
    assert rows_of(other.read("dds", "receipts_qc").select("receipt_id", "qty_received")) == got


def test_daily_receipts_continue_after_any_batch(spark, scratch):
    """Made-up receipts: one without a date, one id on two dates."""
    rows = [(f"R{d}", "P", "L", f"2025-01-0{d}", "W", str(d), "1", "0", None) for d in (1, 2, 3)]
    rows += [("R1", "P", "L", "2025-01-03", "W", "9", "1", "0", None), ("R9", "P", "L", None, "W", "7", "1", "0", None)]
    staged = spark.createDataFrame(rows, SPECS_BY_NAME["receipts_qc"].staging_schema)
    expected = [("R1", 1), ("R2", 2), ("R3", 3), ("R9", 7)]
    for stop in (1, 2, 3):
        store = TableStore(spark, f"{scratch}-{stop}")
        H.append_daily_receipts(store, staged.where(f"receipt_date <= '2025-01-0{stop}'"))
        later = TableStore(spark, f"{scratch}-{stop}")
        H.append_daily_receipts(later, staged.where(f"receipt_date >= '2025-01-0{stop}' OR receipt_date IS NULL"))
        assert rows_of(later.read("dds", "receipts_qc").select("receipt_id", "qty_received")) == expected
        days = sorted(os.listdir(f"{scratch}-{stop}/batches/dds/receipts_qc"))
        assert days == ["batch=2025-01-01", "batch=2025-01-02", "batch=2025-01-03", "batch=none"]


def _line(spark, lid, amount, status):
    spec = SPECS_BY_NAME["po_lines"]
    row = {"po_id": "P", "po_line_id": lid, "po_date": "2026-01-05", "amount": amount, "unit_price": amount, "qty_ordered": "1", "po_status": status}
    return tuple(row.get(c) for c in spec.column_names)


def test_line_upsert_replaces_by_id_and_repeats_cleanly(spark, scratch):
    spec = SPECS_BY_NAME["po_lines"]
    contracts = spark.createDataFrame([], SPECS_BY_NAME["contracts"].staging_schema)
    store = TableStore(spark, scratch)
    H.upsert_po_lines(store, spark.createDataFrame([_line(spark, "L1", "10.00", "Открыт"), _line(spark, "L2", "5.00", "Открыт")], spec.staging_schema), contracts)
    batch = spark.createDataFrame([_line(spark, "L1", "12.00", "Закрыт"), _line(spark, "L3", "1.00", "Открыт")], spec.staging_schema)
    first = rows_of(H.upsert_po_lines(store, batch, contracts).select("po_line_id", "amount", "po_status"))
    again = rows_of(H.upsert_po_lines(store, batch, contracts).select("po_line_id", "amount", "po_status"))
    assert first == again
    assert [r[0] for r in first] == ["L1", "L2", "L3"] and first[0][2] == "Закрыт"


def _keys(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "id string")


def test_replaced_rows_are_found_by_key_and_by_whole_file(spark, scratch, monkeypatch):
    for n, keys in enumerate((["a", "b", None], ["c", "d"], ["e", "e", "f"])):
        _keys(spark, *keys).selectExpr("id", f"{n} AS n").coalesce(1).write.mode("append").parquet(scratch)
    table = spark.read.parquet(scratch)
    cases = [("c", "d", "x"), ("c", "d", None, "e"), ("x",), ("a", "b", "c", "d", "e", "f", None)]
    for most in (H.MOST_REPEATED, 0):
        monkeypatch.setattr(H, "MOST_REPEATED", most)
        for keys in cases:
            kept, replaced = H.part_replaced(table, "id", _keys(spark, *keys), "n")
            rows = [("a", 0), ("b", 0), ("c", 1), ("d", 1), ("e", 2), ("e", 2), ("f", 2), (None, 0)]
            assert rows_of(kept) == [r for r in rows if r[0] not in keys]
            assert rows_of(replaced) == [r for r in rows if r[0] in keys]


def test_stored_rows_stay_where_they_are_when_a_few_are_replaced(spark, scratch):
    _keys(spark, *"abcdefgh").selectExpr("id", "repeat(id, 9) AS wide").write.mode("append").parquet(scratch)
    kept, _ = H.part_replaced(spark.read.parquet(scratch), "id", _keys(spark, "a", "b"))
    moved = [line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LeftAnti" in line]
    assert any("_hash" in line and "rightHint=(strategy=broadcast)" in line for line in moved)
