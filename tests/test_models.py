"""Learned scores checked by held-out accuracy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from supplyscope.plans import models as Mo
from supplyscope.plans.cleanse import cleanse_receipts, cleanse_suppliers, kept_lines
from supplyscope.sources.tables import read_staged


def _auc(df, score, label):
    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC").evaluate(data)


def test_late_risk_beats_chance_on_later_lines(spark, odd_dir):
    s = read_staged(spark, odd_dir)
    lines, receipts = kept_lines(s), cleanse_receipts(s.receipts_qc)
    scored = Mo.late_risk_model(lines, receipts)
    later = lines.where(F.col("po_date") >= F.lit(Mo.TRAIN_CUTOFF))
    assert scored.count() == later.count()
    assert scored.where(~F.col("late_probability").between(0.0, 1.0)).count() == 0
    truth = Mo.labelled_lines(lines, receipts).where(F.col("late").isNotNull()).select("po_line_id", "late")
    joined = scored.join(truth, "po_line_id")
    if joined.where(F.col("late") == 1.0).count() >= 100:
        assert _auc(joined, "late_probability", "late") >= 0.62


def test_clusters_cover_every_supplier(spark, odd_dir):
    s = read_staged(spark, odd_dir)
    lines = kept_lines(s)
    clusters = Mo.supplier_clusters(lines, cleanse_receipts(s.receipts_qc), k=4)
    assert clusters.count() == lines.where("supplier_id IS NOT NULL").select("supplier_id").distinct().count()
    assert clusters.where(~F.col("cluster").between(0, 3)).count() == 0


def test_forecast_covers_open_undelivered_lines(spark, odd_dir):
    s = read_staged(spark, odd_dir)
    out = Mo.receipt_date_forecast_job(spark, odd_dir)
    assert out.where(F.col("forecast_receipt_date") <= F.lit(Mo.AS_OF)).count() == 0
    assert out.count() == out.select("po_line_id").distinct().count() > 0
    assert s.po_lines.count() > 0
