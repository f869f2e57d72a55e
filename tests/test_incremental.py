"""Batches applied one after another end where one load of everything ends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_rows import rows_of

from supplyscope.plans import incremental, pipeline
from supplyscope.plans.cleanse import PINNED_LOAD_TS
from supplyscope.plans.marts import REPORT_ORDER
from supplyscope.sources.specs import ALL_SPECS
from supplyscope.sources.tables import Staged, TableStore, read_staged

KEYS = {spec.name: spec.key for spec in ALL_SPECS}


def full_load(spark, staged, root):
    store = TableStore(spark, root)
    pipeline.stage_parquet(store, staged)
    pipeline.cleanse_all(spark, store, PINNED_LOAD_TS)
    pipeline.build_marts(spark, store)
    return store


def contents(store):
    tables = {name: rows_of(store.read("dds", name)) for name in KEYS}
    return tables | {name: rows_of(store.read("dm", name)) for name in REPORT_ORDER}


@pytest.mark.parametrize("most_touched", [incremental.MOST_TOUCHED, 1000])
def test_batches_equal_one_load_in_every_table(spark, odd_dir, scratch, monkeypatch, most_touched):
    """Tables with nulls and repeated keys, dealt by key into three batches, so that
    contracts, lines and receipts arrive in every order; facts are made anew for all
    lines or for touched ones."""
    monkeypatch.setattr(incremental, "MOST_TOUCHED", most_touched)
    staged = read_staged(spark, odd_dir)
    part = {name: F.abs(F.hash(F.coalesce(F.col(key), F.lit("")))) % 3 for name, key in KEYS.items()}
    batches = [{name: staged.get(name).where(part[name] == i) for name in KEYS} for i in range(3)]
    expected = contents(full_load(spark, staged, f"{scratch}/whole"))
    store = full_load(spark, Staged(**batches[0]), f"{scratch}/parts")
    for i in (1, 2):
        incremental.apply_batch(store, batches[i], f"batch {i}", PINNED_LOAD_TS)
    got = contents(store)
    for name in expected:
        assert got[name] == expected[name], name
    incremental.apply_batch(store, batches[1], "batch 1", PINNED_LOAD_TS)
    assert contents(store) == expected


def test_a_failed_batch_changes_nothing(spark, tiny_dir, scratch):
    staged = read_staged(spark, tiny_dir)
    store = full_load(spark, staged, scratch)
    before = rows_of(store.read("dm", "supplier_delay"))
    # A made-up impossible date.
    bad = staged.receipts_qc.limit(5).withColumn("receipt_date", F.lit("2026-02-31"))
    with pytest.raises(Exception, match="receipts_qc.receipt_date"):
        incremental.apply_batch(store, {"receipts_qc": bad, "suppliers": staged.suppliers.limit(3)}, "bad")
    assert rows_of(store.read("dm", "supplier_delay")) == before
