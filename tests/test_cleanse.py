"""Cleansed tables against their reference SQL, on the tiny and the odd tables."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows

from supplyscope.plans import cleanse as C

CASES = [
    (C.cleanse_suppliers_job, C.CLEANSED_SUPPLIERS_SQL),
    (C.cleanse_departments_job, C.CLEANSED_DEPARTMENTS_SQL),
    (C.cleanse_contracts_job, C.CLEANSED_CONTRACTS_SQL),
    (C.cleanse_contracts_default_lead_job, C.CLEANSED_CONTRACTS_DEFAULT_LEAD_SQL),
    (C.cleanse_po_lines_job, C.LINE_ROWS_SQL),
    (C.cleanse_po_lines_exists_job, C.KEPT_LINES_SQL),
    (C.cleanse_receipts_job, C.CLEANSED_RECEIPTS_SQL),
    (C.cleanse_receipts_null_false_job, C.CLEANSED_RECEIPTS_NULL_FALSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleansed_tables_match_reference(spark, tiny_dir, odd_dir, job, sql):
    for folder in (tiny_dir, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)
