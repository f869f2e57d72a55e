"""Physical plans: no cross products, no Python row functions in the reports,
and the stored-table path reads only the columns a mart needs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from supplyscope.plans import marts, pipeline, reports
from supplyscope.sources.tables import TableStore, read_staged

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        marts.supplier_delay_by_exists_flag_job,
        marts.line_delay_days_job,
        reports.supplier_scorecard_job,
        reports.otif_by_supplier_job,
        reports.exact_delay_percentiles_job,
        reports.contract_utilization_job,
        reports.spend_cube_job,
        reports.price_outliers_job,
    ],
    ids=lambda j: j.__name__,
)
def test_reports_have_no_cross_products_or_python(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for word in FORBIDDEN:
        assert word not in plan


def test_marts_over_stored_tables_prune_columns(spark, tiny_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    pipeline.stage_parquet(store, read_staged(spark, tiny_dir))
    pipeline.cleanse_all(spark, store)
    lines = store.read("dds", "po_lines")
    mart = marts.contract_share(lines)
    plan = _plan(mart)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("item_name" not in line for line in scans)
    assert any("contract_flag" in line and "amount" in line for line in scans)


@pytest.mark.parametrize("job", [marts.no_contract_depts_job, reports.exact_delay_percentiles_job, reports.monthly_contract_share_job], ids=lambda j: j.__name__)
def test_reports_scan_only_the_columns_they_need(spark, tiny_dir, monkeypatch, job):
    monkeypatch.setattr(marts, "store_mart", lambda spark, name, mart: mart)
    scans = [line for line in _plan(job(spark, tiny_dir)).splitlines() if line.startswith("ReadSchema:") and "po_line_id" in line]
    assert scans and all("item_name" not in line and "warehouse" not in line for line in scans)
