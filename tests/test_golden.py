"""A hand-made load with a hand-worked answer: all six marts, in order."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from supplyscope.plans import cleanse as C
from supplyscope.plans import marts as M
from supplyscope.sources.specs import SPECS_BY_NAME
from supplyscope.sources.tables import Staged


def _rows(spark, table, given: list[dict]):
    spec = SPECS_BY_NAME[table]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in given], spec.staging_schema)


@pytest.fixture(scope="module")
def staged(spark):
    suppliers = [
        {"supplier_id": "SUP1", "supplier_name": "Old name", "updated_at": "2025-01-01"},
        {"supplier_id": "SUP1", "supplier_name": ' ООО "Альфа" ', "updated_at": "2025-06-01"},
        {"supplier_id": "SUP2", "supplier_name": "  ", "updated_at": "2025-02-01"},
        {"supplier_id": "SUP3", "supplier_name": "Dated", "updated_at": "2025-03-01"},
        {"supplier_id": "SUP3", "supplier_name": "Undated", "updated_at": None},
    ]
    departments = [{"dept_id": "DEP1", "dept_name": "Логистика"}, {"dept_id": "DEP1", "dept_name": "Логистика"}, {"dept_id": "DEP2", "dept_name": "ОТК"}]
    contracts = [
        {"contract_id": "C1", "status": "Действует"},
        {"contract_id": "C2", "status": "Истёк"},
        {"contract_id": "C3", "status": " Действует"},
    ]

    def line(lid, sid, cid, dept, amount, promised):
        return {"po_line_id": lid, "supplier_id": sid, "contract_id": cid, "dept_id": dept, "amount": amount, "promised_delivery_date": promised}

    lines = [
        line("L1", "SUP1", "C1", "DEP1", "100.00", "2025-07-10"),
        line("L1", "SUP1", "C1", "DEP1", "100.00", "2025-07-10"),
        line("L2", "SUP1", None, "DEP1", "50.00", "2025-07-10"),
        line("L3", "SUP1", " C1 ", "DEP2", "150.00", None),
        line("L4", "SUP2", "C2", "DEP2", "200.00", "2025-07-10"),
        line("L5", "SUP2", "C3", "DEP2", "100.00", "2025-07-10"),
        line("L6", "SUP3", "C404", "DEP1", "300.00", "2025-07-10"),
        line("L7", "SUP9", " ", "DEP9", "100.00", "2025-07-10"),
        line("L8", "SUP3", None, "DEP2", "0.00", "2025-07-10"),
    ]

    def receipt(rid, lid, day, received, rejected, reason):
        return {"receipt_id": rid, "po_line_id": lid, "receipt_date": day, "qty_received": received, "qty_rejected": rejected, "reject_reason": reason}

    receipts = [
        receipt("RC1", "L1", "2025-07-08", "60", "0", None),
        receipt("RC2", "L1", "2025-07-15", "40", "4", "Брак партии"),
        receipt("RC2", "L1", "2025-07-15", "40", "4", "Брак партии"),
        receipt("RC3", "L2", "2025-07-07", "50", "1", " "),
        receipt("RC4", "L3", "2025-07-20", "10", "0", None),
        receipt("RC5", "L4", "2025-07-11", "800", "1", "Нарушение упаковки"),
        receipt("RC6", "L6", "2025-07-10", "0", "0", None),
        receipt("RC7", "L7", "2025-07-13", "10", None, None),
        receipt("RC8", "L99", "2025-07-13", "5", "5", "Брак партии"),
    ]
    return Staged(
        suppliers=_rows(spark, "suppliers", suppliers),
        departments=_rows(spark, "departments", departments),
        contracts=_rows(spark, "contracts", contracts),
        po_lines=_rows(spark, "po_lines", lines),
        receipts_qc=_rows(spark, "receipts_qc", receipts),
    )


@pytest.fixture(scope="module")
def all_marts(staged):
    return M.build_all_marts(
        C.line_rows(staged), C.cleanse_receipts(staged.receipts_qc), C.cleanse_suppliers(staged.suppliers), C.cleanse_departments(staged.departments)
    )


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_supplier_delay(all_marts):
    assert _tuples(all_marts["supplier_delay"]) == [
        ("SUP9", None, 1, 1, D("100.00"), D("3.00"), 3),
        ("SUP2", None, 1, 1, D("100.00"), D("1.00"), 1),
        ("SUP1", 'ООО "Альфа"', 3, 1, D("33.33"), D("1.67"), 5),
        ("SUP3", "Undated", 1, 0, D("0.00"), D("0.00"), 0),
    ]


def test_supplier_rejects(all_marts):
    assert _tuples(all_marts["supplier_rejects"]) == [
        ("SUP9", None, 10, None, None),
        ("SUP3", "Undated", 0, 0, None),
        ("SUP1", 'ООО "Альфа"', 160, 5, D("3.13")),
        ("SUP2", None, 800, 1, D("0.13")),
    ]


def test_supplier_reject_reasons(all_marts):
    assert _tuples(all_marts["supplier_reject_reasons"]) == [
        ("SUP9", None, "НЕ УКАЗАНО", None),
        ("SUP1", 'ООО "Альфа"', "Брак партии", 4),
        ("SUP1", 'ООО "Альфа"', "НЕ УКАЗАНО", 1),
        ("SUP2", None, "Нарушение упаковки", 1),
        ("SUP3", "Undated", "НЕ УКАЗАНО", 0),
    ]


def test_contract_share(all_marts):
    assert _tuples(all_marts["contract_share"]) == [
        ("expired", D("600.00"), D("60.00")),
        ("in_contract", D("250.00"), D("25.00")),
        ("no_contract", D("150.00"), D("15.00")),
    ]


def test_off_contract_marts(all_marts):
    assert _tuples(all_marts["no_contract_suppliers"]) == [
        ("SUP9", None, D("100.00"), D("100.00"), D("100.00")),
        ("SUP1", 'ООО "Альфа"', D("50.00"), D("300.00"), D("16.67")),
    ]
    assert _tuples(all_marts["no_contract_depts"]) == [
        ("DEP9", None, D("100.00"), D("100.00"), D("100.00")),
        ("DEP1", "Логистика", D("50.00"), D("450.00"), D("11.11")),
    ]


def test_repeated_contract_multiplies_lines_only_in_join_mode(spark, staged):
    extra = _rows(spark, "contracts", [{"contract_id": "C1", "status": "Истёк"}])
    doubled = staged.replace(contracts=staged.contracts.unionByName(extra))
    joined = C.cleanse_po_lines(doubled.po_lines, doubled.contracts, contract_match="join")
    exists = C.cleanse_po_lines(doubled.po_lines, doubled.contracts, contract_match="exists")
    assert joined.agg({"amount": "sum"}).first()[0] == D("1250.00")
    assert exists.agg({"amount": "sum"}).first()[0] == D("1000.00")
    assert {r.po_line_id: r.contract_flag for r in exists.collect()}["L1"] == "in_contract"
