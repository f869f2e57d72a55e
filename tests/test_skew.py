"""Heavily skewed made-up data: one supplier with a third of the lines, one
line id repeated many times, many lines without a contract.  Results must
equal a plain Python computation."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from supplyscope.plans import cleanse as C
from supplyscope.plans import marts as M
from supplyscope.sources.specs import SPECS_BY_NAME
from supplyscope.sources.tables import Staged


def _df(spark, table, rows):
    spec = SPECS_BY_NAME[table]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.staging_schema)


@pytest.fixture(scope="module")
def skewed(spark):
    lines, receipts = [], []
    for i in range(3000):
        supplier = "HOT" if i % 3 == 0 else f"S{i % 40:02d}"
        contract = None if i % 4 == 0 else f"C{i % 7}"
        promised = f"2025-03-{1 + i % 28:02d}"
        lines.append({"po_line_id": f"L{i:05d}", "supplier_id": supplier, "contract_id": contract, "amount": f"{i % 50}.25",
                      "promised_delivery_date": promised, "po_date": "2025-01-01"})
        receipts.append({"receipt_id": f"R{i:05d}", "po_line_id": f"L{i:05d}", "receipt_date": f"2025-03-{1 + (i * 7) % 28:02d}",
                         "qty_received": str(10 + i % 5), "qty_rejected": str(i % 3)})
    # One line exported 400 times, identical rows: deduplication keeps one.
    lines += [dict(lines[0]) for _ in range(400)]
    contracts = [{"contract_id": f"C{k}", "status": "Действует" if k % 2 else "Истёк"} for k in range(7)]
    return Staged(
        suppliers=_df(spark, "suppliers", [{"supplier_id": "HOT", "supplier_name": "Hot"}]),
        departments=_df(spark, "departments", []),
        contracts=_df(spark, "contracts", contracts),
        po_lines=_df(spark, "po_lines", lines),
        receipts_qc=_df(spark, "receipts_qc", receipts),
    ), lines, receipts


def _pct(n, d):
    return None if d == 0 else (Decimal(100) * Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_marts_under_skew_equal_plain_python(spark, skewed):
    staged, lines, receipts = skewed
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows = C.line_rows(staged).repartition(16)
        delay = {r.supplier_id: r for r in M.supplier_delay(rows, C.cleanse_receipts(staged.receipts_qc), C.cleanse_suppliers(staged.suppliers)).collect()}
        spend = {r.supplier_id: r for r in M.no_contract_suppliers(rows, C.cleanse_suppliers(staged.suppliers)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    unique = {ln["po_line_id"]: ln for ln in lines}
    last = {r["po_line_id"]: r["receipt_date"] for r in receipts}
    want = defaultdict(lambda: [0, 0])
    off = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for lid, ln in unique.items():
        late = (int(last[lid][-2:]) - int(ln["promised_delivery_date"][-2:])) > 0
        want[ln["supplier_id"]][0] += 1
        want[ln["supplier_id"]][1] += int(late)
        amount = Decimal(ln["amount"])
        off[ln["supplier_id"]][1] += amount
        if ln["contract_id"] is None:
            off[ln["supplier_id"]][0] += amount
    assert set(delay) == set(want)
    for sid, (total, late) in want.items():
        assert (delay[sid].lines_total, delay[sid].lines_delayed) == (total, late)
        assert delay[sid].delayed_share_pct == _pct(late, total)
    assert delay["HOT"].supplier_name == "Hot" and delay["HOT"].lines_total == 1000
    for sid, (no, total) in off.items():
        if no > 0:
            assert (spend[sid].amount_no_contract, spend[sid].amount_total) == (no, total)


def test_contract_category_mismatch_under_skew_equals_plain_python(spark):
    # Made-up lines: contract HOT carries a third of them; categories and
    # amounts are NULL now and then; one contract has no category and one
    # id is not in the contract table at all.
    from supplyscope.plans import reports as R

    cats = ["A", "B", "C", None]
    lines = []
    for i in range(3000):
        contract = "HOT" if i % 3 == 0 else ["K1", "K2", "KX", None][i % 4]
        amount = None if i % 11 == 0 else f"{i % 37}.{i % 100:02d}"
        lines.append({"po_line_id": f"L{i:05d}", "contract_id": contract, "category": cats[(i // 3) % 4], "amount": amount,
                      "po_date": "2025-01-01"})
    contracts = [
        {"contract_id": "HOT", "supplier_id": "S1", "category": "A", "status": "Действует"},
        {"contract_id": "K1", "supplier_id": "S2", "category": "B", "status": "Действует"},
        {"contract_id": "K2", "supplier_id": "S2", "category": None, "status": "Действует"},
    ]
    staged = Staged(
        suppliers=_df(spark, "suppliers", []),
        departments=_df(spark, "departments", []),
        contracts=_df(spark, "contracts", contracts),
        po_lines=_df(spark, "po_lines", lines),
        receipts_qc=_df(spark, "receipts_qc", []),
    )
    got = {
        (r.contract_id, r.line_category): (r.supplier_id, r.contract_category, r.lines, r.amount_total, r.share_pct)
        for r in R.contract_category_mismatch(C.kept_lines(staged), C.cleanse_contracts(staged.contracts)).collect()
    }

    terms = {c["contract_id"]: c for c in contracts if c["category"] is not None}
    count, spend, total = defaultdict(int), defaultdict(lambda: None), defaultdict(lambda: None)
    for ln in lines:
        cid = ln["contract_id"]
        if cid not in terms:
            continue
        amount = None if ln["amount"] is None else Decimal(ln["amount"])
        if amount is not None:
            total[cid] = (total[cid] or Decimal(0)) + amount
        if ln["category"] is None or ln["category"] == terms[cid]["category"]:
            continue
        key = (cid, ln["category"])
        count[key] += 1
        if amount is not None:
            spend[key] = (spend[key] or Decimal(0)) + amount
    expected = {
        key: (terms[key[0]]["supplier_id"], terms[key[0]]["category"], n, spend[key],
              None if spend[key] is None or total[key[0]] is None else _pct(spend[key], total[key[0]]))
        for key, n in count.items()
    }
    assert got == expected
    assert any(key[0] == "HOT" for key in got)
