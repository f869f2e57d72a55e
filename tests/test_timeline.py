"""Reports on earlier states against reference SQL that compares rows plainly."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows

from supplyscope.plans import timeline


@pytest.mark.parametrize("name", ["supplier_record_at_order", "month_end_open_orders", "supplier_delay_change"])
@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_timeline_report_matches_reference(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(timeline, f"{name}_job")(spark, folder), getattr(timeline, f"{name.upper()}_SQL"), folder)
