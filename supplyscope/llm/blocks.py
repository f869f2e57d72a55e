"""Comparing the members of buckets without one task per bucket.

A bucket of any size is dealt into blocks of bounded size, and every pair of
blocks becomes one group.  Groups report only a few links that join their
members, never all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_groups(entries: DataFrame, member: list[str], size: int) -> DataFrame:
    """(first, second) lists whose members are to be compared.

    ``entries`` holds a column ``key`` and the columns ``member``.  Buckets of
    one member have nothing to compare.  ``second`` is empty where the members
    of ``first`` are to be compared with one another.
    """
    buckets = entries.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    blocks = F.ceil(F.col("_n") / size)
    dealt = entries.join(buckets, "key").select("key", *member, blocks.alias("_blocks"), F.pmod(F.xxhash64(*member), blocks).alias("_block"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    low, high = F.least("_block", "_other"), F.greatest("_block", "_other")
    one = F.struct(*member)
    return (
        met.groupBy("key", low.alias("_low"), high.alias("_high"))
        .agg(
            F.collect_list(F.when(F.col("_block") == F.least("_block", "_other"), one)).alias("first"),
            F.collect_list(F.when(F.col("_block") != F.least("_block", "_other"), one)).alias("second"),
        )
        .where((F.size("first") + F.size("second")) > 1)
        .select("first", "second")
    )


def lowest_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 linked by (i, j): the lowest node that each can reach."""
    labels = np.arange(n)
    while len(i):
        low = np.minimum(labels[i], labels[j])
        new = labels.copy()
        for ends in (labels[i], labels[j], i, j):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == labels).all():
            break
        labels = new
    return labels
