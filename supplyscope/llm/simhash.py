"""SimHash fingerprints of word shingles and groups of near-equal ones.

Fingerprints link when few bits differ.  With at most three differing bits, at
least five of the eight bytes are equal in place, and so at least three of the
four in one half.  The inverted index therefore lists fingerprints by three
bytes with their positions: eight lists per fingerprint, each as selective as
24 bits.  Within a list the equal bytes of a pair are counted, pairs that miss
the guaranteed number are dropped, and the rest are verified bit by bit.
Equal fingerprints are compared once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.blocks import block_groups, lowest_labels
from supplyscope.operators.components import connected_components
from supplyscope.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 2000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats
    included; a text of fewer words is one shingle, one of none gives zero."""
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a : a + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, bits) for every row; text_key is a hash of the exact
    text, bits the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), words) for text in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view(np.int64))], ["doc_id", "text_key", "bits"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(hashed, "doc_id bigint, text_key bigint, bits bigint")


def byte_lists(bits: DataFrame) -> DataFrame:
    """(key, bits): each fingerprint in the lists of its three-byte groups."""
    keys = []
    for number, places in enumerate(c for half in (range(4), range(4, 8)) for c in combinations(half, 3)):
        key = F.lit(number).cast("bigint")
        for place in places:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftright("bits", 8 * place).bitwiseAND(F.lit(255)))
        keys.append(key)
    return bits.select(F.explode(F.array(*keys)).alias("key"), "bits")


def near_links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join all distinct fingerprints which ``max_bits`` (at
    most 3) or fewer bits separate, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte lists guarantee matches for up to 3 differing bits")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.empty((2, 0), np.int64)]
            sides = [(c.flatten().field(0).to_numpy(), c.value_lengths().to_numpy()) for c in (batch.column(0), batch.column(1))]
            ends = [np.cumsum(n) for _, n in sides]
            for row in range(batch.num_rows):
                x, y = (v[e[row] - n[row] : e[row]] for (v, n), e in zip(sides, ends))
                other = y if len(y) else x
                i, j = [], []
                for a in range(0, len(x), 500):
                    differ = x[a : a + 500, None] ^ other[None, :]
                    equal = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2) if len(x) > 2 else 8
                    near = (equal >= 8 - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
                    p, q = np.nonzero(near)
                    i.append(p + a)
                    j.append(q + (len(x) if len(y) else 0))
                i, j = np.concatenate(i or [[]]).astype(int), np.concatenate(j or [[]]).astype(int)
                apart = i != j
                if apart.any():
                    members = np.concatenate([x, y])
                    labels = lowest_labels(len(members), i[apart], j[apart])
                    moved = np.flatnonzero(labels != np.arange(len(members)))
                    pairs.append(np.stack([members[moved], members[labels[moved]]]))
            a, b = np.concatenate(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return block_groups(byte_lists(bits), ["bits"], BLOCK).mapInArrow(linked, "a bigint, b bigint").distinct()


def group_firsts(hashed: DataFrame, order: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """(bits, first) for every fingerprint in ``hashed``: the least ``order``
    among all rows that links reach from it, its own included."""
    distinct = hashed.groupBy("bits").agg(F.min(order).alias("own"))
    groups = connected_components(near_links(distinct.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    # A group or a fingerprint may hold a third of all rows.  Spark can split such a key only where both sides of a join are plain tables.
    linked = stored(distinct.join(groups, "bits", "left"), "simhash-linked")
    firsts = stored(linked.where("component IS NOT NULL").groupBy("component").agg(F.min("own").alias("first")), "simhash-firsts")
    alone = linked.where("component IS NULL").select("bits", F.col("own").alias("first"))
    return stored(linked.join(firsts, "component").select("bits", "first").unionByName(alone), "simhash-named")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    Texts without a word, null among them, have fingerprint zero and link like
    any other.  Rows that repeat a doc_id each get their row.
    """
    hashed = stored(fingerprints(docs, words), "simhash")
    named = group_firsts(hashed, F.col("doc_id"), max_bits)
    return hashed.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each SimHash group: that with the smallest doc_id,
    null only if the group has no other.  Rows are told apart by doc_id and
    text, so a doc_id that is null or repeated in other groups costs no row."""
    hashed = stored(fingerprints(docs), "simhash")
    first = group_firsts(hashed, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).select("first.doc_id", "first.text_key").distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(first["doc_id"]) & (keyed["_text_key"] == first["text_key"])
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
