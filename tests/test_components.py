"""Groups over long chains, and strict casts of text with a line break."""

from pyspark.sql import functions as F

from supplyscope.functions import casts
from supplyscope.operators.components import connected_components
from supplyscope.plans.linking import connected_groups


def test_a_long_chain_is_one_group(spark):
    pairs = spark.range(500).select(F.explode(F.array(F.format_string("S%04d", "id"), F.format_string("S%04d", F.col("id") + 1))).alias("supplier_id"), F.col("id").cast("string").alias("value"))
    groups = connected_groups(pairs)
    assert groups.count() == 501 and groups.select("group_id").distinct().collect() == [("S0000",)]


def test_separate_and_lone_nodes(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (9, 7), (5, 5), (None, 4)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (9, 7), (5, 5)}
    assert connected_components(links.limit(0)).count() == 0


def test_patterns_refuse_a_trailing_line_break(spark):
    for pattern, good in ((casts.DATE_PATTERN, "2024-01-05"), (casts.INT_PATTERN, "12"), (casts.decimal_pattern(), "1.50")):
        row = spark.range(1).select(F.lit(good).rlike(pattern), F.lit(good + "\n").rlike(pattern)).first()
        assert tuple(row) == (True, False)
