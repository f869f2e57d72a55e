"""Rouble spend, its drivers and repaired receipts against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from table_rows import assert_same_rows, rows_of

from supplyscope.plans import currency, receipt_repair
from supplyscope.plans.cleanse import cleanse_departments, cleanse_receipts, cleanse_suppliers, kept_lines
from supplyscope.sources.tables import TableStore, read_staged


@pytest.mark.parametrize("name", ["rouble_spend", "spend_change_drivers", "receipt_line_repair"])
@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_report_matches_reference(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    module = receipt_repair if name == "receipt_line_repair" else currency
    assert_same_rows(getattr(module, f"{name}_job")(spark, folder), getattr(module, f"{name.upper()}_SQL"), folder)


def test_rates_hold_until_the_next_and_late_corrections_win(spark):
    """Made-up rates: a gap of days, a corrected rate, a unit of 10."""
    rates = [("2025-01-02", "USD", "1", "90.0000", "2025-01-01"), ("2025-01-05", "USD", "1", "100.0000", "2025-01-04"), ("2025-01-05", " USD ", "1", "95.5000", "2025-01-05"), ("2025-01-02", "CNY", "10", "120.0050", "2025-01-01")]
    day = lambda n: dt.date(2025, 1, n)
    lines = [("L1", "U", day(1), 1), ("L2", "U", day(4), 1), ("L3", "U", day(9), 2), ("L4", "C", day(3), 1), ("L5", None, day(3), 7), ("L6", "X", day(3), 7)]
    found = currency.rouble_lines(
        spark.createDataFrame(lines, "po_line_id string, contract_id string, po_date date, n int").selectExpr("*", "CAST(n AS DECIMAL(18,2)) AS amount"),
        spark.createDataFrame([("U", "USD"), ("C", "CNY"), ("X", None)], "contract_id string, currency string"),
        spark.createDataFrame(rates, "rate_date string, currency string, units string, rate string, published_at string"),
    )
    got = {r.po_line_id: (r.rate_date, None if r.amount_rub is None else str(r.amount_rub)) for r in found.collect()}
    assert got == {"L1": (None, None), "L2": (day(2), "90.00"), "L3": (day(5), "191.00"), "L4": (day(2), "12.00"), "L5": (None, "7.00"), "L6": (None, "7.00")}


def test_marts_and_repaired_receipts_are_stored(spark, tiny_dir, scratch):
    s = read_staged(spark, tiny_dir)
    store = TableStore(spark, scratch)
    lines = currency._converted(spark, tiny_dir, currency.ROUBLE_LINES)
    stored_lines = currency.build_rouble_marts(store, lines, cleanse_suppliers(s.suppliers), cleanse_departments(s.departments))
    total = stored_lines.selectExpr("sum(amount_rub)").first()[0]
    assert sum(r.amount_total for r in store.read("dm_rub", "contract_share").collect()) == total
    assert store.read("dm_rub", "no_contract_suppliers").count() > 0 and store.read("dm_rub", "no_contract_depts").count() > 0
    receipts = cleanse_receipts(s.receipts_qc)
    report = receipt_repair.repair_receipts(store, receipts, kept_lines(s, columns=receipt_repair.REPAIR_LINES))
    found = {r.receipt_id: r.found_po_line_id for r in report.collect() if r.found_po_line_id}
    expected = [{**r.asDict(), "po_line_id": found.get(r.receipt_id, r.po_line_id)} for r in receipts.collect()]
    assert found and rows_of(store.read("dds", "receipts_qc")) == rows_of(spark.createDataFrame([tuple(r.values()) for r in expected], receipts.schema))
