"""Marts and their row-level inputs against reference SQL."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, rows_of

from supplyscope.plans import marts as M

CASES = [
    (M.supplier_delay_job, M.SUPPLIER_DELAY_SQL),
    (M.supplier_delay_by_exists_flag_job, M.SUPPLIER_DELAY_BY_EXISTS_FLAG_SQL),
    (M.supplier_rejects_job, M.SUPPLIER_REJECTS_SQL),
    (M.supplier_reject_reasons_job, M.SUPPLIER_REJECT_REASONS_SQL),
    (M.contract_share_job, M.CONTRACT_SHARE_SQL),
    (M.no_contract_suppliers_job, M.NO_CONTRACT_SUPPLIERS_SQL),
    (M.no_contract_depts_job, M.NO_CONTRACT_DEPTS_SQL),
    (M.line_delay_days_job, M.LINE_DELAY_DAYS_SQL),
    (M.receipt_lines_job, M.RECEIPT_LINES_SQL),
    (M.last_receipt_per_line_job, M.LAST_RECEIPT_PER_LINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_marts_match_reference(spark, tiny_dir, odd_dir, job, sql):
    for folder in (tiny_dir, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_facts_hold_one_row_per_received_line(spark):
    """Made-up receipts of one line with two reject reasons."""
    lines = spark.createDataFrame([("L1", "S1", "2025-01-01")] * 2, "po_line_id string, supplier_id string, promised_delivery_date string")
    receipts = spark.createDataFrame(
        [("L1", "2025-01-03", 5, 1, "x"), ("L1", "2025-01-09", 4, 2, None), ("L1", "2025-01-02", 1, 1, "x")],
        "po_line_id string, receipt_date string, qty_received int, qty_rejected int, reject_reason string",
    )
    dated = [t.withColumn(c, t[c].cast("date")) for t, c in ((lines, "promised_delivery_date"), (receipts, "receipt_date"))]
    facts = M.line_receipt_facts(*dated)
    assert facts.count() == 1
    names = spark.createDataFrame([("S1", "one")], "supplier_id string, supplier_name string")
    assert rows_of(M.supplier_delay_from_facts(facts, names).select("lines_total", "lines_delayed", "max_delay_days")) == [(2, 2, 8)]
    reasons = M.supplier_reject_reasons_from_facts(facts, names).select("reject_reason", "qty_rejected_total")
    assert dict(rows_of(reasons)) == {"x": 4, M.UNSPECIFIED_REASON: 4}
