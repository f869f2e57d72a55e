"""Output column names and types of the reports stay stable."""

from __future__ import annotations

import pytest

from supplyscope.plans import marts, quality, reports

EXPECTED = {
    marts.supplier_delay_job: "supplier_id string, supplier_name string, lines_total bigint, lines_delayed bigint, "
    "delayed_share_pct decimal(18,2), avg_delay_days decimal(18,2), max_delay_days int",
    marts.supplier_rejects_job: "supplier_id string, supplier_name string, qty_received_total bigint, qty_rejected_total bigint, "
    "reject_share_pct decimal(18,2)",
    marts.contract_share_job: "contract_flag string, amount_total decimal(28,2), share_pct decimal(18,2)",
    marts.no_contract_depts_job: "dept_id string, dept_name string, amount_no_contract decimal(28,2), amount_total decimal(28,2), "
    "no_contract_share_pct decimal(18,2)",
    reports.spend_by_contract_currency_job: "currency string, lines bigint, amount_total decimal(28,2)",
    reports.supplier_abc_class_job: "supplier_id string, amount_total decimal(28,2), spend_rank bigint, "
    "cumulative_share_pct decimal(18,2), abc_class string",
    reports.receipt_gaps_job: "receipt_id string, po_line_id string, receipt_seq int, days_since_previous int",
    quality.staging_profile_job: "table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint, "
    "padded_count bigint, distinct_count bigint, max_length int",
}


def _simple(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields).replace("integer", "int")


@pytest.mark.parametrize("job", list(EXPECTED), ids=lambda j: j.__name__)
def test_output_schema(spark, tiny_dir, job):
    assert _simple(job(spark, tiny_dir)) == EXPECTED[job]
