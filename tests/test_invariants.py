"""Laws between reports that must hold on any data."""

from __future__ import annotations

from collections import defaultdict

from table_rows import rows_of

import pytest
from pyspark.sql import functions as F

from supplyscope.plans import cleanse as C
from supplyscope.plans import marts as M
from supplyscope.plans import reports as R
from supplyscope.sources.tables import read_staged


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    s = read_staged(spark, odd_dir)
    return {
        "rows": C.line_rows(s),
        "kept": C.kept_lines(s),
        "receipts": C.cleanse_receipts(s.receipts_qc),
        "suppliers": C.cleanse_suppliers(s.suppliers),
        "departments": C.cleanse_departments(s.departments),
    }


def test_reasons_add_up_to_supplier_rejects(inputs):
    rejects = {r.supplier_id: r.qty_rejected_total for r in M.supplier_rejects(inputs["receipts"], inputs["rows"], inputs["suppliers"]).collect()}
    by_reason = defaultdict(lambda: None)
    for r in M.supplier_reject_reasons(inputs["receipts"], inputs["rows"], inputs["suppliers"]).collect():
        if r.qty_rejected_total is not None:
            by_reason[r.supplier_id] = (by_reason[r.supplier_id] or 0) + r.qty_rejected_total
    assert {k: by_reason[k] for k in rejects} == rejects


def test_contract_share_adds_up_to_all_spend(inputs):
    total = inputs["rows"].agg(F.sum("amount")).first()[0]
    shares = M.contract_share(inputs["rows"]).collect()
    assert sum(r.amount_total for r in shares) == total
    off = {r.contract_flag: r.amount_total for r in shares}["no_contract"]
    assert sum(r.amount_no_contract for r in M.no_contract_suppliers(inputs["rows"], inputs["suppliers"]).collect()) == off
    assert sum(r.amount_no_contract for r in M.no_contract_depts(inputs["rows"], inputs["departments"]).collect()) == off


def test_category_parts_add_up(inputs):
    for r in R.category_flag_spend(inputs["kept"]).collect():
        assert r.amount_in_contract + r.amount_expired + r.amount_no_contract == r.amount_total


def test_cube_grand_total_equals_all_lines(inputs):
    cube = R.spend_cube(inputs["kept"])
    grand = cube.where(F.col("grouping_id") == 7).first()
    assert grand.lines == inputs["kept"].count()


def test_marts_survive_repartitioning(spark, inputs):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = rows_of(M.supplier_delay(inputs["rows"], inputs["receipts"], inputs["suppliers"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    b = rows_of(M.supplier_delay(inputs["rows"].repartition(7), inputs["receipts"].repartition(5), inputs["suppliers"]))
    assert a == b
