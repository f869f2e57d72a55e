"""Connected components of a graph given as a table of links.

Every round has two steps, each a grouped minimum and a join.  First every
node passes the smallest node it knows to its larger neighbours, then to its
smaller ones.  That halves the distances in a group, so even a long chain
settles in a few rounds, and a hot node only ever receives one row per
neighbour.  Each round is stored in the shared work folder, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.session import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``.

    ``links`` has two columns of one orderable type.  ``component`` is the
    smallest node that can be reached.  Links with a null end are ignored; a
    link from a node to itself makes it a component of its own.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    state, before, step = ends.distinct(), None, 0
    while True:
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.parquet(f"{folder}/{step}")
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return state.groupBy("node").agg(F.min("other").alias("component"))
        before, step = now, step + 1
        state = _to_smaller(_to_larger(state))


def _to_larger(state: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node it knows.

    Links may repeat; the other step drops repeats."""
    both = state.unionByName(state.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = both.where(F.col("other") > F.col("node")).join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    roots = state.where(F.col("node") == F.col("other"))
    return larger.unionByName(roots)


def _to_smaller(state: DataFrame) -> DataFrame:
    """Each node links its smaller neighbours and itself to the smallest of them."""
    least = state.groupBy("node").agg(F.min("other").alias("least"))
    smaller = state.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return smaller.unionByName(least.select("node", F.col("least").alias("other"))).distinct()
