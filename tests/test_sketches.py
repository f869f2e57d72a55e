"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from supplyscope.plans import linking, sketches
from supplyscope.plans.cleanse import cleanse_receipts, cleanse_suppliers, kept_lines
from supplyscope.plans.reports import received_lines
from supplyscope.sources.tables import read_staged


def test_orders_estimate_within_five_percent(spark, odd_dir):
    s = read_staged(spark, odd_dir)
    lines = kept_lines(s)
    exact = {
        (r.supplier_id, r.month): r.n
        for r in lines.selectExpr("supplier_id", "date_format(po_date, 'yyyy-MM') AS month", "po_id")
        .groupBy("supplier_id", "month")
        .agg(F.count_distinct("po_id").alias("n"))
        .collect()
    }
    got = sketches.approx_orders_per_supplier(lines).collect()
    assert len(got) == len(exact)
    for r in got:
        truth = exact[(r.supplier_id, r.month)]
        assert abs(r.orders_estimate - truth) <= max(1, 0.05 * truth)


def test_lines_move_and_not_register_sets(spark):
    lines = spark.range(0, 100, 1, 4).selectExpr("cast(id % 3 AS string) AS supplier_id", "date_add(date'2025-01-01', cast(id AS int)) AS po_date", "cast(id AS string) AS po_id")
    plan = sketches.approx_orders_per_supplier(lines)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange") :]
    assert plan.count("Exchange") == 1
    assert "HashAggregate" not in below


def test_delay_quantiles_within_rank_error(spark, odd_dir):
    s = read_staged(spark, odd_dir)
    lines, receipts = kept_lines(s), cleanse_receipts(s.receipts_qc)
    delays: dict = {}
    for r in received_lines(lines, receipts).select("supplier_id", "delay_days").collect():
        delays.setdefault(r.supplier_id, []).append(r.delay_days)
    got = sketches.approx_delay_quantiles(lines, receipts).collect()
    assert len(got) == len(delays)
    for r in got:
        values = delays[r.supplier_id]
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.delay_p50), (0.9, r.delay_p90)):
            assert sum(x < v for x in values) <= math.ceil((q + 0.01) * n)
            assert sum(x <= v for x in values) >= math.floor((q - 0.01) * n)


def test_heavy_suppliers_meet_share_bounds(spark, odd_dir):
    lines = kept_lines(read_staged(spark, odd_dir)).repartition(7)
    all_ids = [r.supplier_id for r in lines.select("supplier_id").collect()]
    counts = Counter(sid for sid in all_ids if sid is not None)
    n = len(all_ids)
    got = {r.supplier_id: r.lines_estimate for r in sketches.approx_heavy_suppliers(lines).collect()}
    for sid, c in counts.items():
        if c >= 0.01 * n:
            assert sid in got
        if c < 0.005 * n:
            assert sid not in got
    for sid, est in got.items():
        assert abs(est - counts[sid]) <= 0.001 * n


def test_misra_gries_error_bound_with_few_counters(spark, odd_dir):
    lines = kept_lines(read_staged(spark, odd_dir)).where("supplier_id IS NOT NULL").repartition(5)
    counts = Counter(r.supplier_id for r in lines.select("supplier_id").collect())
    n = sum(counts.values())
    k = 20
    heavy, total = sketches.heavy_hitters(lines, "supplier_id", 0.0, k)
    assert total == n
    for r in heavy.collect():
        assert counts[r.supplier_id] - n / (k + 1) <= r.estimate <= counts[r.supplier_id]


def _brute_force_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders: dict = {}
    for sid, inn, name in rows:
        find(sid)
        if inn is not None:
            holders.setdefault(("inn", inn), []).append(sid)
        if name is not None:
            norm = " ".join(name.lower().replace('"', "").replace("«", "").replace("»", "").split(" "))
            while "  " in norm:
                norm = norm.replace("  ", " ")
            holders.setdefault(("name", norm.strip(" ")), []).append(sid)
    for members in holders.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps: dict = {}
    for sid, _, _ in rows:
        comps.setdefault(find(sid), []).append(sid)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_link_groups_equal_union_find(spark, odd_dir):
    suppliers = cleanse_suppliers(read_staged(spark, odd_dir).suppliers)
    rows = [(r.supplier_id, r.inn, r.supplier_name) for r in suppliers.where("supplier_id IS NOT NULL").collect()]
    expected = _brute_force_groups(rows)
    got = {r.supplier_id: (r.group_id, r.group_size) for r in linking.supplier_link_groups(suppliers).collect()}
    assert got == expected
    assert expected, "the odd tables share at least one tax number"
