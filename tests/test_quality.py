"""Quality checks against reference SQL, plus quarantine on made-up bad rows."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows

from supplyscope.plans import quality as Q
from supplyscope.sources.specs import SPECS_BY_NAME
from supplyscope.sources.tables import Staged, TableStore

NAMES = [
    "orphan_receipts",
    "unknown_supplier_lines",
    "unknown_contract_lines",
    "contract_supplier_mismatch",
    "staging_profile",
    "dedup_audit",
    "cast_quarantine",
    "quantity_balance_check",
    "duplicate_tax_ids",
]


@pytest.mark.parametrize("name", NAMES)
def test_quality_check_matches_reference(spark, odd_dir, name):
    job = getattr(Q, f"{name}_job")
    sql = getattr(Q, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_quarantine_sets_aside_rows_with_bad_values(spark):
    spec = SPECS_BY_NAME["receipts_qc"]
    rows = [
        ("R1", "P", "L1", "2025-01-05", "W", "10", "9", "1", None),
        ("R2", "P", "L1", "2025-02-30", "W", "10", "10", "0", None),
        ("R3", "P", "L2", "2025-01-05", "W", "1.0", "1", "", None),
        ("R4", "P", "L2", "2025-01", "W", "99999999999", "1", "0", None),
        ("R5", "P", "L3", None, "W", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, spec.staging_schema)
    good, bad, values = Q.quarantine_split(df, spec)
    assert sorted(r.receipt_id for r in good.collect()) == ["R1", "R5"]
    assert sorted(r.receipt_id for r in bad.collect()) == ["R2", "R3", "R4"]
    got = sorted((r.key_value, r.column_name, r.value) for r in values.collect())
    assert got == [
        ("R2", "receipt_date", "2025-02-30"),
        ("R3", "qty_received", "1.0"),
        ("R3", "qty_rejected", ""),
        ("R4", "qty_received", "99999999999"),
        ("R4", "receipt_date", "2025-01"),
    ]
    staged = Staged(receipts_qc=df, suppliers=spark.createDataFrame([], SPECS_BY_NAME["suppliers"].staging_schema))
    assert staged.receipts_qc.count() == 5


def test_rows_without_bad_values_are_cleansed(spark, scratch):
    """Made-up receipts, one with a date that does not exist."""
    row = lambda key, date: (key, "P", "L1", date, "W", "10", "9", "1", None)
    frames = {name: spark.createDataFrame([], spec.staging_schema) for name, spec in SPECS_BY_NAME.items()}
    frames["receipts_qc"] = spark.createDataFrame([row("R1", "2025-01-05"), row("R2", "2025-02-30")], SPECS_BY_NAME["receipts_qc"].staging_schema)
    store = TableStore(spark, scratch)
    values = Q.load_with_quarantine(store, Staged(**frames))
    assert [tuple(r) for r in values.collect()] == [("receipts_qc", "R2", "receipt_date", "2025-02-30")]
    assert [r.receipt_id for r in store.read("dds", "receipts_qc").collect()] == ["R1"]
    assert [r.receipt_id for r in store.read("quarantine", "receipts_qc_rows").collect()] == ["R2"]
