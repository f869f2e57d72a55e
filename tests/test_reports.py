"""Reports against their reference SQL on the odd tables (nulls, repeats)."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows

from supplyscope.plans import reports as R

NAMES = [
    "supplier_scorecard",
    "otif_by_supplier",
    "monthly_supplier_delay",
    "top_late_suppliers",
    "delay_histogram",
    "exact_delay_percentiles",
    "lead_time_vs_agreed",
    "open_overdue_lines",
    "delivery_balance",
    "split_deliveries",
    "receipt_gaps",
    "monthly_contract_share",
    "category_flag_spend",
    "spend_cube",
    "buyer_off_contract",
    "dept_top_suppliers",
    "spend_by_contract_currency",
    "supplier_abc_class",
    "item_price_stats",
    "price_outliers",
    "blocked_supplier_spend",
    "contract_expiry_watch",
    "contract_utilization",
    "reject_reason_pareto",
    "quality_trend_monthly",
    "warehouse_weekly_receipts",
    "receipts_before_order",
    "supplier_price_drift",
    "receipt_reason_by_warehouse",
    "buyer_lead_time",
    "supplier_concentration",
    "supplier_scorecard_monthly",
    "contract_renewal_gap",
    "contract_category_mismatch",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, odd_dir, name):
    job = getattr(R, f"{name}_job")
    sql = getattr(R, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
