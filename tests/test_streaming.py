"""Streaming jobs restarted from their checkpoint equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from table_rows import rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplyscope.plans import cleanse as C
from supplyscope.plans import marts as M
from supplyscope.plans import reports as R
from supplyscope.sources.tables import TableStore, read_staged
from supplyscope.streaming import jobs


def test_weekly_receipts_survive_a_restart(spark, tiny_dir, scratch):
    receipts = read_staged(spark, tiny_dir).receipts_qc
    source, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    store = TableStore(spark, os.path.join(scratch, "out"))
    half = F.abs(F.hash("receipt_id")) % 2
    receipts.where(half == 0).repartition(3).write.parquet(source)
    jobs.weekly_receipts_stream(spark, source, store, checkpoint, files_per_trigger=1)
    # The second wave repeats a few receipts of the first, as a resent file would.
    receipts.where(half == 1).unionByName(receipts.where(half == 0).limit(20)).repartition(3).write.mode("append").parquet(source)
    jobs.weekly_receipts_stream(spark, source, store, checkpoint, files_per_trigger=1)
    expected = rows_of(R.warehouse_weekly_receipts(C.cleanse_receipts(receipts)))
    assert rows_of(store.read("stream", "warehouse_weekly_receipts")) == expected


def test_line_stream_keeps_one_current_row_per_line(spark, odd_dir, scratch):
    staged = read_staged(spark, odd_dir)
    source, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    store = TableStore(spark, os.path.join(scratch, "out"))
    staged.po_lines.repartition(4).write.parquet(source)
    jobs.lines_cleanse_stream(spark, source, staged.contracts, store, checkpoint, files_per_trigger=2)
    got = rows_of(jobs.current_lines(store).select("po_line_id", "amount", "contract_flag"))
    assert got == rows_of(C.kept_lines(staged).select("po_line_id", "amount", "contract_flag"))


def test_supplier_delay_stream_is_incremental_and_replay_safe(spark, tiny_dir, scratch):
    staged = read_staged(spark, tiny_dir)
    receipts = staged.receipts_qc
    lines_dir = os.path.join(scratch, "lines")
    C.kept_lines(staged).write.parquet(lines_dir)
    lines = spark.read.parquet(lines_dir)
    source, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    store = TableStore(spark, os.path.join(scratch, "out"))
    # Early receipts first; the later wave brings each line's last delivery
    # and repeats a few files' worth of rows, as a resent export would.
    order = F.row_number().over(Window.partitionBy("po_line_id").orderBy(F.col("receipt_date").desc()))
    ranked = receipts.withColumn("_r", order)
    ranked.where(F.col("_r") > 1).drop("_r").repartition(2).write.parquet(source)
    jobs.supplier_delay_stream(spark, source, lines, store, checkpoint, files_per_trigger=1)
    later = ranked.where(F.col("_r") == 1).drop("_r")
    later.unionByName(receipts.limit(30)).repartition(3).write.mode("append").parquet(source)
    jobs.supplier_delay_stream(spark, source, lines, store, checkpoint, files_per_trigger=1)
    expected = M.supplier_delay(lines, C.cleanse_receipts(receipts), C.cleanse_suppliers(staged.suppliers)).select(
        "supplier_id", "lines_total", "lines_delayed", "delayed_share_pct", "max_delay_days"
    )
    assert rows_of(jobs.current_supplier_delay(store)) == rows_of(expected)


def test_only_later_receipts_change_a_line(spark):
    day = dt.date
    newest = spark.createDataFrame(
        [("new", day(2025, 1, 9)), ("later", day(2025, 1, 9)), ("same", day(2025, 1, 3)), ("undated", None), ("unknown", day(2025, 1, 9))],
        "po_line_id string, last_receipt_date date",
    )
    lines = spark.createDataFrame(
        [(k, "S", day(2025, 1, 4)) for k in ("new", "later", "same", "undated")], "po_line_id string, supplier_id string, promised_delivery_date date"
    )
    before = spark.createDataFrame(
        [("later", day(2025, 1, 2)), ("later", day(2025, 1, 6)), ("same", day(2025, 1, 3))], "po_line_id string, last_receipt_date date"
    )
    got = jobs._lines_changed(newest, lines, before).select("po_line_id", "d_lines", "d_delayed", "d_delay_sum", "delay")
    assert sorted(map(tuple, got.collect())) == [("later", 0, 0, 3, 5), ("new", 1, 1, 5, 5), ("undated", 1, 0, 0, 0)]


def test_a_large_batch_is_written_by_all_its_tasks(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(0, 300, 1, 30)
    assert store.append_batch("stream", "numbers", rows, 4).count() == 300
    assert len(store.read("stream", "numbers").inputFiles()) == 30
    assert store.append_batch("stream", "numbers", rows, 4).count() == 300
    assert store.read("stream", "numbers").count() == 600


def test_state_is_kept_on_disk_and_the_session_as_it_was(spark, scratch):
    source, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    usual = spark.conf.get(jobs.STATE_STORE)
    spark.createDataFrame([("a",), ("a",), ("b",)], "receipt_id string").write.parquet(source)
    seen = []
    ids = spark.readStream.schema("receipt_id string").parquet(source).dropDuplicates(["receipt_id"])
    jobs.run(ids, lambda batch, _: seen.extend(sorted(r[0] for r in batch.collect())), checkpoint, "append")
    assert seen == ["a", "b"]
    assert "RocksDB" in open(os.path.join(checkpoint, "offsets", "0")).read()
    assert spark.conf.get(jobs.STATE_STORE) == usual
