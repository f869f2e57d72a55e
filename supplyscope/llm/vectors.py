"""Near-duplicate vectors by iterative quantisation.

A rotation learned on a bounded sample turns every vector into a balanced
binary code.  Codes meet in multi-index Hamming tables: the code is cut into
four parts, and two codes that differ in at most seven bits share a part up to
one bit, so each part is listed once per bit left out.  Codes that meet and lie
close form candidate groups, and within these all original vectors are
compared in double precision, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.blocks import block_groups, lowest_labels
from supplyscope.operators.components import connected_components
from supplyscope.session import fresh_folder

BITS = 64
PARTS = 4
#: Codes further apart than this are not compared by their vectors.
CODE_DISTANCE = 10
SAMPLE = 20_000
BLOCK = 2000


def learn_rotation(sample: np.ndarray, bits: int = BITS, steps: int = 50, seed: int = 0) -> np.ndarray:
    """A (dimensions, bits) projection whose signs keep angles: the principal
    directions, turned step by step to bring the signs close to the values."""
    width = sample.shape[1]
    bits = min(bits, width)
    directions = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :bits]
    values = sample @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.where(values @ turn >= 0, 1.0, -1.0).T @ values)
        turn = (u @ v).T
    return directions @ turn


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit rows of length ``width``; shorter vectors are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def part_keys(code: str, bits: int) -> list:
    """The table keys of a code: every part with each of its bits left out."""
    size = math.ceil(bits / PARTS)
    keys = []
    for part in range(PARTS):
        for bit in range(min(size, bits - part * size)):
            mask = ((1 << size) - 1) & ~(1 << bit)
            value = F.shiftrightunsigned(code, part * size).bitwiseAND(F.lit(mask))
            keys.append(value.bitwiseOR(F.lit((part * size + bit) << (size + 1)).cast("bigint")))
    return keys


def near_codes(codes: DataFrame, bits: int, distance: int) -> DataFrame:
    """(a, b): links that join all codes which the tables bring together and
    at most ``distance`` bits separate."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.empty((2, 0), np.int64)]
            for row in range(batch.num_rows):
                x, y = (batch.column(c)[row].values.field(0).to_numpy() for c in (0, 1))
                members, other = np.concatenate([x, y]), y if len(y) else x
                i, j = np.nonzero(np.bitwise_count((x[:, None] ^ other[None, :]).view(np.uint64)) <= distance)
                j = j + (len(x) if len(y) else 0)
                if (apart := i != j).any():
                    labels = lowest_labels(len(members), i[apart], j[apart])
                    moved = np.flatnonzero(labels != np.arange(len(members)))
                    out.append(np.stack([members[moved], members[labels[moved]]]))
            a, b = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    entries = codes.select(F.explode(F.array(*part_keys("code", bits))).alias("key"), "code")
    return block_groups(entries, ["code"], BLOCK).mapInArrow(linked, "a bigint, b bigint").distinct()


def similar_vectors(rows: DataFrame, least: float = 0.95, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Two vectors link when their cosine reaches ``least``.  Vectors that are
    null, empty, zero or hold a null or non-finite component link with
    nothing; vectors of unequal length do not link.  Rows that repeat an id
    count as one vector, the smallest.  ``kept`` marks the smallest id of each
    component.
    """
    spark = rows.sparkSession
    folder = fresh_folder(spark, "vectors")
    vectors = rows.groupBy(F.col(id_column).alias("id")).agg(F.min(F.col(column).cast("array<double>")).alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull(), F.lit(False))
    vectors.withColumn("sound", sound).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    good = stored.where("sound").select("id", "vector")
    count, width = good.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    named = F.col("id").alias(id_column)
    if not count:
        return stored.select(named, F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    share = min(1.0, SAMPLE / count)
    sample = good.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)).select("vector").toArrow()
    drawn = sample.column(0).combine_chunks() if sample.num_rows else good.select("vector").limit(SAMPLE).toArrow().column(0).combine_chunks()
    rotation = learn_rotation(matrix(drawn, width))
    bits = rotation.shape[1]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.zeros((batch.num_rows, 64), np.uint8)
            signs[:, :bits] = matrix(batch.column(1), width) @ rotation >= 0
            code = np.packbits(signs, axis=1, bitorder="little").view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code)], ["id", "vector", "code"])

    kind = good.schema["id"].dataType.simpleString()
    good.mapInArrow(coded, f"id {kind}, vector array<double>, code bigint").write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    groups = connected_components(near_codes(codes.select("code").distinct(), bits, CODE_DISTANCE))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, second = (batch.column(c)[row].values for c in (0, 1))
                ids = pa.concat_arrays([first.field(0), second.field(0)])
                sizes = np.concatenate([s.field(1).value_lengths().to_numpy(zero_copy_only=False) for s in (first, second)])
                x = matrix(first.field(1), width)
                y = matrix(second.field(1), width) if len(second) else x
                shift = len(x) if len(second) else 0
                links = np.zeros(len(ids), np.int64)
                i, j = np.nonzero(x @ y.T >= least)
                j = j + shift
                apart = (i != j) & (sizes[i] == sizes[j])
                i, j = i[apart], j[apart]
                np.add.at(links, i, 1)
                if shift:
                    np.add.at(links, j, 1)
                labels = lowest_labels(len(ids), i, j)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), ids.take(pa.array(labels[some])), pa.array(links[some])], ["a", "b", "n"])

    grouped = codes.join(groups.withColumnRenamed("node", "code"), "code", "left").withColumn("key", F.coalesce("component", "code"))
    block_groups(grouped, ["id", "vector"], BLOCK).mapInArrow(compared, f"a {kind}, b {kind}, n bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return (
        stored.select("id")
        .join(counts, "id", "left")
        .join(components, "id", "left")
        .select(named, F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
    )


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all stored vectors."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
