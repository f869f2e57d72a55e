"""Learned scores over suppliers and order lines, trained with Spark MLlib.

* :func:`late_risk_model` learns from delivered lines ordered before a
  cutoff which lines arrive late, using only what is known when ordering,
  and scores every later line with a probability;
* :func:`bad_supplier_scores` fits a two-component Gaussian mixture to each
  supplier's smoothed lateness and reject rates and reports the posterior of
  the worse component: the chance the supplier belongs to the habitually late
  and defective group;
* :func:`supplier_clusters` groups suppliers by k-means on standardised
  lateness, rejects, off-contract share and volume;
* :func:`receipt_date_forecast` predicts when open lines will arrive: the
  promised date plus the supplier's typical slip, shrunk toward the overall
  slip for suppliers with little history.

Per-supplier statistics are grouped aggregates (two-phase, so a supplier
holding a third of the lines is reduced on every map task first); training
and scoring are distributed MLlib stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.functions.domain import delay_days
from supplyscope.plans.cleanse import cleanse_receipts, cleanse_suppliers, kept_lines
from supplyscope.plans.reports import AS_OF, not_cancelled, receipt_facts_per_line
from supplyscope.session import stored
from supplyscope.sources.specs import FLAG_NO_CONTRACT
from supplyscope.sources.tables import read_staged

TRAIN_CUTOFF = dt.date(2026, 1, 1)
OPEN_STATUS = "Открыт"


def labelled_lines(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Kept lines with receipt facts (left join) and, when received, the
    ``late`` label (delay > 0)."""
    facts = receipt_facts_per_line(receipts)
    joined = lines.join(facts, "po_line_id", "left")
    delay = delay_days(F.col("last_receipt_date"), F.col("promised_delivery_date"))
    return joined.withColumn("late", F.when(F.col("receipts").isNotNull(), (delay > 0).cast("double")))


def _smoothed_rate(events: str, trials: str, prior: float, strength: float):
    return (F.col(events) + F.lit(prior * strength)) / (F.col(trials) + F.lit(strength))


def late_risk_model(lines: DataFrame, receipts: DataFrame, cutoff: dt.date = TRAIN_CUTOFF, prior_strength: float = 20.0) -> DataFrame:
    """Probability that each line ordered on or after ``cutoff`` arrives late.

    Trained on received lines ordered before ``cutoff``.  Features: the
    supplier's smoothed late rate among training lines, item, category,
    department, contract flag, log quantity and amount, and the promised lead
    (days from order to promise).  No receipt of a scored line is used.
    """
    data = stored(labelled_lines(lines, receipts), "labelled-lines")
    train = data.where((F.col("po_date") < F.lit(cutoff)) & F.col("late").isNotNull())
    score = data.where(F.col("po_date") >= F.lit(cutoff))
    base_rate = train.agg(F.avg("late")).first()[0] or 0.0
    supplier_rate = train.groupBy("supplier_id").agg(F.sum("late").alias("_late"), F.count(F.lit(1)).alias("_n")).select(
        "supplier_id", _smoothed_rate("_late", "_n", base_rate, prior_strength).alias("supplier_late_rate")
    )

    def features(df: DataFrame) -> DataFrame:
        rate = F.coalesce(F.col("supplier_late_rate"), F.lit(base_rate))
        lead = F.datediff("promised_delivery_date", "po_date")
        return (
            df.join(supplier_rate, "supplier_id", "left")
            .select(
                "po_line_id",
                "late",
                F.log(F.greatest(rate, F.lit(1e-4)) / F.greatest(F.lit(1.0) - rate, F.lit(1e-4))).alias("supplier_logit"),
                F.log1p(F.coalesce(F.col("qty_ordered").cast("double"), F.lit(0.0))).alias("log_qty"),
                F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
                F.coalesce(lead.cast("double"), F.lit(0.0)).alias("lead_days"),
                lead.isNull().cast("double").alias("lead_missing"),
                *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in ("item_id", "category", "dept_id", "contract_flag")],
            )
        )

    cats = ["item_id", "category", "dept_id", "contract_flag"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"))
    stages.append(
        VectorAssembler(
            inputCols=["supplier_logit", "log_qty", "log_amount", "lead_days", "lead_missing", *[f"{c}_vec" for c in cats]],
            outputCol="features",
        )
    )
    stages.append(LogisticRegression(labelCol="late", featuresCol="features", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(features(train))
    scored = model.transform(features(score))
    return scored.select("po_line_id", vector_to_array("probability")[1].alias("late_probability"))


def late_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return late_risk_model(kept_lines(s), cleanse_receipts(s.receipts_qc))


def supplier_behaviour(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per supplier: received lines, late lines, received and rejected
    quantity, spend and off-contract spend."""
    data = labelled_lines(lines.where(F.col("supplier_id").isNotNull()), receipts)
    return data.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("late").alias("received_lines"),
        F.coalesce(F.sum("late"), F.lit(0.0)).alias("late_lines"),
        F.coalesce(F.sum("qty_received"), F.lit(0)).cast("double").alias("qty_received"),
        F.coalesce(F.sum("qty_rejected"), F.lit(0)).cast("double").alias("qty_rejected"),
        F.sum(F.col("amount").cast("double")).alias("spend"),
        F.sum(F.when(F.col("contract_flag") == FLAG_NO_CONTRACT, F.col("amount").cast("double")).otherwise(0.0)).alias("off_contract_spend"),
    )


def _with_rates(behaviour: DataFrame, strength: float = 20.0) -> DataFrame:
    behaviour = stored(behaviour, "supplier-behaviour")
    totals = behaviour.agg(
        (F.sum("late_lines") / F.sum("received_lines")).alias("late_prior"), (F.sum("qty_rejected") / F.sum("qty_received")).alias("reject_prior")
    ).first()
    late_prior = totals["late_prior"] or 0.0
    reject_prior = totals["reject_prior"] or 0.0
    return behaviour.select(
        "*",
        _smoothed_rate("late_lines", "received_lines", late_prior, strength).alias("late_rate"),
        _smoothed_rate("qty_rejected", "qty_received", reject_prior, strength * 50).alias("reject_rate"),
    )


def _logit(c: str):
    p = F.least(F.greatest(F.col(c), F.lit(1e-5)), F.lit(1 - 1e-5))
    return F.log(p / (F.lit(1.0) - p))


def bad_supplier_scores(lines: DataFrame, receipts: DataFrame, suppliers: DataFrame, seed: int = 7) -> DataFrame:
    """Posterior probability that each supplier belongs to the worse of two
    behaviour groups (later and more defective), from a Gaussian mixture on
    smoothed late and reject rates (logit scale, standardised)."""
    rated = _with_rates(supplier_behaviour(lines, receipts))
    points = rated.select("*", _logit("late_rate").alias("_late_logit"), _logit("reject_rate").alias("_reject_logit"))
    assembled = VectorAssembler(inputCols=["_late_logit", "_reject_logit"], outputCol="_raw").transform(points)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    gmm = GaussianMixture(featuresCol="_x", k=2, seed=seed, probabilityCol="_p", predictionCol="_c").fit(scaled)
    means = [row["mean"].toArray() for row in gmm.gaussiansDF.collect()]
    worse = max(range(len(means)), key=lambda i: float(means[i][0] + means[i][1]))
    scored = gmm.transform(scaled).withColumn("bad_probability", vector_to_array("_p")[worse])
    named = scored.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
    return named.select(
        "supplier_id",
        "supplier_name",
        "received_lines",
        F.round("late_rate", 4).alias("late_rate"),
        F.round("reject_rate", 4).alias("reject_rate"),
        F.col("bad_probability").alias("bad_probability"),
        (F.col("bad_probability") >= 0.5).alias("likely_bad"),
    )


def bad_supplier_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return bad_supplier_scores(kept_lines(s), cleanse_receipts(s.receipts_qc), cleanse_suppliers(s.suppliers))


def supplier_clusters(lines: DataFrame, receipts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Behaviour segments: k-means over standardised late rate, reject rate,
    off-contract share and log spend."""
    rated = _with_rates(supplier_behaviour(lines, receipts))
    pts = rated.select(
        "*",
        (F.col("off_contract_spend") / F.greatest(F.col("spend"), F.lit(1e-9))).alias("off_contract_share"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
    )
    cols = ["late_rate", "reject_rate", "off_contract_share", "log_spend"]
    assembled = VectorAssembler(inputCols=cols, outputCol="_raw").transform(pts)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(featuresCol="_x", k=k, seed=seed, predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "supplier_id",
        F.col("cluster").cast("int").alias("cluster"),
        "lines",
        F.round("late_rate", 4).alias("late_rate"),
        F.round("reject_rate", 4).alias("reject_rate"),
        F.round("off_contract_share", 4).alias("off_contract_share"),
        F.round("spend", 2).alias("spend"),
    )


def supplier_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return supplier_clusters(kept_lines(s), cleanse_receipts(s.receipts_qc))


def supplier_slip(history: DataFrame, prior_strength: float = 10.0) -> tuple[DataFrame, float]:
    """Smoothed mean days from promised date to last receipt per supplier,
    over received lines with a promised date; and the overall mean."""
    slips = history.where(F.col("last_receipt_date").isNotNull() & F.col("promised_delivery_date").isNotNull()).select(
        "supplier_id", F.datediff("last_receipt_date", "promised_delivery_date").cast("double").alias("_slip")
    )
    overall = slips.agg(F.avg("_slip")).first()[0] or 0.0
    per = slips.groupBy("supplier_id").agg(F.sum("_slip").alias("_s"), F.count(F.lit(1)).alias("_n"))
    smoothed = per.select("supplier_id", ((F.col("_s") + F.lit(overall * prior_strength)) / (F.col("_n") + F.lit(prior_strength))).alias("expected_slip_days"))
    return smoothed, overall


def forecast_receipts(open_lines: DataFrame, history: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Forecast receipt date = promised date + the supplier's expected slip,
    never before ``as_of + 1`` (a line still open cannot arrive in the past).
    Lines without a promised date are forecast from the order date plus the
    usual promised lead."""
    slip, overall = supplier_slip(history)
    lead = history.where(F.col("promised_delivery_date").isNotNull()).agg(F.avg(F.datediff("promised_delivery_date", "po_date"))).first()[0] or 0.0
    base = F.coalesce(F.col("promised_delivery_date"), F.date_add(F.col("po_date"), int(round(lead))))
    expected = F.coalesce(F.col("expected_slip_days"), F.lit(overall))
    forecast = F.date_add(base, F.round(expected).cast("int"))
    if as_of is not None:
        forecast = F.greatest(forecast, F.date_add(F.lit(as_of), 1))
    return open_lines.join(slip, "supplier_id", "left").select(
        "po_line_id",
        "supplier_id",
        "promised_delivery_date",
        F.round(expected, 2).alias("expected_slip_days"),
        forecast.alias("forecast_receipt_date"),
    )


def receipt_date_forecast(lines: DataFrame, receipts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open, undelivered lines (status open, received quantity below the
    ordered quantity) with their forecast receipt date."""
    data = stored(labelled_lines(lines, receipts), "labelled-lines")
    open_lines = data.where(
        (F.col("po_status") == OPEN_STATUS) & not_cancelled(F.col("po_status")) & (F.coalesce(F.col("qty_received"), F.lit(0)) < F.col("qty_ordered"))
    )
    return forecast_receipts(open_lines, data, as_of)


def receipt_date_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_staged(spark, tables_dir)
    return receipt_date_forecast(kept_lines(s), cleanse_receipts(s.receipts_qc))
