"""One row per business key.

Deduplication is a grouped aggregate, not a window: ``max`` over a struct of
the whole row keeps one complete row per key, and Spark computes it in two
phases (per map partition, then per key after the shuffle), so a key repeated
millions of times is reduced before it moves.

The survivor is deterministic: among rows of one key (and, for versioned
tables, of the winning version) the greatest whole row wins, comparing the
columns in declared order as binary text with NULL lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.session import stored

_ROW = "_kept_row"

#: Hashes of repeated keys that are sent to every executor, about 100 MB.
MOST_REPEATED = 5_000_000


def _unpack(cols: Sequence[str], keys: Sequence[str]) -> list:
    """The kept row's columns; key columns come from the grouping key itself
    (equal to the row's value), so the result stays known to be partitioned
    on the key and a following join or aggregate on it needs no shuffle."""
    return [F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in cols]


def dedup_by_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per distinct ``key`` value (one or more columns);
    all NULL keys form one group."""
    cols = list(columns or df.columns)
    keys = [key] if isinstance(key, str) else list(key)
    kept = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias(_ROW))
    return kept.select(*_unpack(cols, keys))


def dedup_wide(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of :func:`dedup_by_key`, for stored tables of wide rows.

    A hash per row finds the keys that stand more than once, and only their rows
    move to be compared; all others are kept where they are read.  Keys that share
    a hash are compared too, which changes nothing.  Where very many keys repeat,
    all rows are compared."""
    cols = list(columns or df.columns)
    hashes = df.select(F.xxhash64(key).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = stored(hashes.where(F.col("_rows") > 1).select("_hash"), "repeated-keys")
    if repeated.count() > MOST_REPEATED:
        return dedup_by_key(df, key, cols)
    repeated, same = F.broadcast(repeated), F.xxhash64(key) == F.col("_hash")
    single = df.select(*cols).join(repeated, same, "left_anti")
    return single.unionByName(dedup_by_key(df.select(*cols).join(repeated, same, "left_semi"), key, cols))


def dedup_latest(df: DataFrame, key: str, version: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the row with the greatest ``version`` text per key, NULL ranking
    above every value (the order of a descending sort with NULLs first)."""
    cols = list(columns or df.columns)
    ranked = F.struct(
        F.col(version).isNull().alias("_undated"),
        F.col(version).alias("_version"),
        *[F.col(c) for c in cols],
    )
    return df.groupBy(key).agg(F.max(ranked).alias(_ROW)).select(*_unpack(cols, [key]))


def sql_dedup(source: str, key: str | Sequence[str], columns: Sequence[str], version: str | None = None) -> str:
    """The same survivor rule as DuckDB SQL text (for reference queries)."""
    order = [f'"{c}" DESC NULLS LAST' for c in columns]
    if version:
        order = [f'("{version}" IS NULL) DESC', f'"{version}" DESC NULLS LAST'] + order
    cols = ", ".join(f'"{c}"' for c in columns)
    keys = ", ".join(f'"{k}"' for k in ([key] if isinstance(key, str) else key))
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {', '.join(order)}) AS _rn "
        f"FROM {source}) WHERE _rn = 1"
    )
