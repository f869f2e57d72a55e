"""Deduplication of wide stored tables moves only rows whose key repeats."""

from __future__ import annotations

from pyspark.sql import functions as F
from table_rows import rows_of

from supplyscope.operators import dedup
from supplyscope.plans.cleanse import deduplicate
from supplyscope.sources.specs import RECEIPTS


def _receipts(spark, scratch):
    """Four files; some ids stand twice with other warehouses, three rows have no id."""
    ids = F.when(F.col("id") % 40 == 7, F.lit("again")).when(F.col("id") < 3, F.lit(None)).otherwise(F.concat(F.lit("R"), F.col("id")))
    rows = spark.range(0, 200, 1, 4).select(*[F.lit(None).cast("string").alias(c) if c != "warehouse" else F.concat(F.lit("W"), F.col("id")).alias(c)
                                              for c in RECEIPTS.column_names if c != "receipt_id"], ids.alias("receipt_id")).select(*RECEIPTS.column_names)
    rows.write.parquet(f"{scratch}/receipts")
    return spark.read.schema(RECEIPTS.staging_schema).parquet(f"{scratch}/receipts")


def test_rows_of_single_keys_stay_where_they_are_read(spark, scratch):
    staged = _receipts(spark, scratch)
    place = F.spark_partition_id().alias("place")
    before = {r.receipt_id: r.place for r in staged.select("receipt_id", place).collect()}
    after = {r.receipt_id: r.place for r in deduplicate(staged, RECEIPTS).select("receipt_id", place).collect()}
    assert after.keys() == before.keys() and len(set(before.values())) > 1
    assert all(after[k] == before[k] for k in before if k not in (None, "again"))


def test_same_rows_as_comparing_all(spark, scratch, monkeypatch):
    staged = _receipts(spark, scratch)
    expected = rows_of(dedup.dedup_by_key(staged, "receipt_id"))
    assert rows_of(dedup.dedup_wide(staged, "receipt_id")) == expected
    monkeypatch.setattr(dedup, "MOST_REPEATED", 1)
    assert rows_of(dedup.dedup_wide(staged, "receipt_id")) == expected
