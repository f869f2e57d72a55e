"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths reaches the driver: at most ``capacity``
numbers, however many documents there are.  The plan is the configuration
linear program over it: every length must be covered by patterns of lengths
that fit one sequence.  Multiplicative weights on the lengths stand for the
dual prices, and a knapsack dynamic program finds the dearest pattern around
each length.  The fractional pattern counts are rounded down and what is left
is packed best-fit.  Pieces then look up their place by their number among
the pieces of equal length, so nothing but small counts is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.llm.byte_bpe import read_vocabulary
from supplyscope.llm.chunks import ChunkMemo, slices
from supplyscope.session import fresh_folder

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2


class JsonTokenizer:
    """A ``tokenizers`` file whose results are kept per chunk."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.token_bytes = np.fromiter((len(self.tokenizer.id_to_token(i) or "") for i in range(size)), np.int64, size)
        self.memo = ChunkMemo(self.chunks)

    def chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, joined, and the number of ids of each.

        Chunks that begin with white space and end without it are encoded as
        one text, far faster than one by one; the byte lengths of the tokens
        tell where each chunk ends."""
        inner = np.fromiter((c[0].isspace() and not c[-1].isspace() for c in chunks), bool, len(chunks))
        ids: list[np.ndarray] = [None] * len(chunks)
        places = np.flatnonzero(inner)
        for a in range(0, len(places), 5000):
            block = places[a : a + 5000]
            got = np.array(self.tokenizer.encode("".join(chunks[i] for i in block), add_special_tokens=False).ids, np.int32)
            ends = np.cumsum(np.fromiter((len(chunks[i].encode()) for i in block), np.int64, len(block)))
            cuts = np.searchsorted(np.cumsum(self.token_bytes[got]), ends) + 1
            for i, one in zip(block, np.split(got, cuts[:-1])):
                ids[i] = one
        rest = np.flatnonzero(~inner)
        for i, one in zip(rest, self.tokenizer.encode_batch([chunks[i] for i in rest], add_special_tokens=False)):
            ids[i] = np.array(one.ids, np.int32)
        return np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids))


@lru_cache(maxsize=2)
def json_tokenizer(content: str) -> JsonTokenizer:
    """One tokenizer per worker process, as its memo pays off over many tasks."""
    return JsonTokenizer(content)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the pieces of every document.

    A document is its token ids and one ``end_id``; a null text counts as
    empty.  Only documents longer than ``capacity`` are cut, into full pieces
    after a first one that takes the remainder.  ``tokenizer`` is the content
    of a ``tokenizers`` JSON file.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_tokenizer(tokenizer)
        for batch in batches:
            texts, keys = batch.column(1).to_pylist(), batch.column(0)
            for a, b in slices(texts, 1_000_000):
                ids, counts = encoder.memo.texts(texts[a:b])
                rows: list[tuple[int, int, int, int, int]] = []
                for i, one in enumerate(np.split(ids, np.cumsum(counts)[:-1])):
                    one = np.append(one, end_id).astype("<u4")
                    starts = [0, *range(len(one) % capacity or capacity, len(one), capacity)] if len(one) > capacity else [0]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(one)])):
                        rows.append((a + i, piece, start, end - start, zlib.crc32(one[start:end])))
                at, piece, start, length, crc = (pa.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([keys.take(at), piece.cast(pa.int32()), start, length, crc], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def fill(weights: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over ``lengths``: the best total weight for each room from 0 to
    ``capacity``, and the length taken last there (-1: none fits)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        if fits:
            values = best[room - lengths[:fits]] + weights[:fits]
            last[room] = values.argmax()
            best[room] = values[last[room]]
    return best, last


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = 40) -> list[tuple[dict[int, int], int]]:
    """Patterns, as copies per length, and how often each is used; together
    they hold exactly the pieces of ``histogram``."""
    left = {length: count for length, count in sorted(histogram.items()) if count}
    plan: list[tuple[dict[int, int], int]] = []

    def use(pattern: dict[int, int], times: int) -> None:
        times = min([times, *(left.get(length, 0) // copies for length, copies in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for length, copies in pattern.items():
                left[length] -= copies * times
                if not left[length]:
                    del left[length]

    placed = 1.0
    while left and placed >= 0.05:
        pieces = sum(left.values())
        lengths, counts = np.array(sorted(left)), np.array([left[k] for k in sorted(left)], float)
        # A little more than in proportion, so that large pieces go first where small ones would do as well.
        weights, used = (lengths / capacity) ** 1.01, {}
        for _ in range(rounds):
            last = fill(weights, lengths, capacity)[1]
            covered = np.zeros(len(lengths))
            for i in np.argsort(-lengths):
                short = counts[i] / rounds - covered[i]
                if short <= 0:
                    continue
                pattern, room = {int(i): 1}, capacity - lengths[i]
                while (j := int(last[room])) >= 0:
                    pattern[j] = pattern.get(j, 0) + 1
                    room -= lengths[j]
                times = short / pattern[int(i)]
                key = tuple(sorted(pattern.items()))
                used[key] = used.get(key, 0) + times
                for j, copies in key:
                    covered[j] += copies * times
            weights = weights * np.exp(-0.5 * np.clip(covered * rounds / counts - 1, -1, 4))
            weights *= (lengths @ counts) / capacity / (weights @ counts)
        sizes = {key: sum(int(lengths[j]) * copies for j, copies in key) for key in used}
        usual = sum(sizes[key] * times for key, times in used.items()) / sum(used.values())
        for key in sorted(used, key=lambda k: (sizes[k], used[k]), reverse=True):
            if sizes[key] >= usual - 1e-6:
                use({int(lengths[j]): copies for j, copies in key}, int(used[key]))
        placed = 1 - sum(left.values()) / pieces
    while left:
        lengths = np.array(sorted(left))
        pattern, room = {int(lengths[-1]): 1}, capacity - int(lengths[-1])
        while fits := np.searchsorted(lengths, room, side="right"):
            while fits and pattern.get(int(lengths[fits - 1]), 0) >= left[int(lengths[fits - 1])]:
                fits -= 1
            if not fits:
                break
            length = int(lengths[fits - 1])
            pattern[length] = pattern.get(length, 0) + 1
            room -= length
        use(pattern, max(left.values()))
    return plan


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the task that made each row and its number among the
    rows of equal length in that task; to be stored before use."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            numbers = []
            for length in batch.column("length").to_pylist():
                numbers.append(n := seen.get(length, 0))
                seen[length] = n + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task] * len(numbers), pa.int32()), pa.array(numbers, pa.int64())], [*batch.schema.names, "_task", "_number"]
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(number, f"{columns}, _task int, _number bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0.

    ``length`` must lie between 1 and ``capacity``.  An empty table stays
    empty; equal rows each get a place of their own.
    """
    spark = pieces.sparkSession
    folder = fresh_folder(spark, "pieces")
    numbered(pieces).write.parquet(folder)
    stored = spark.read.parquet(folder)
    by_task = stored.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    entries, sequences = [], 0
    taken: dict[int, int] = {}
    for pattern, times in packing_plan(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            first = taken.get(length, 0)
            entries.append((length << 40 | first, first, times, sequences, offset))
            taken[length] = first + copies * times
            offset += copies * length
        sequences += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, firsts, times, bases, offsets = table.T
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            i = np.searchsorted(keys, length << 40 | rank, side="right") - 1
            copy, within = np.divmod(rank - firsts[i], times[i])
            values = [pa.array(bases[i] + within), pa.array(offsets[i] + copy * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *values], [*batch.schema.names[:-1], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = stored.join(before, ["_task", "length"]).select(*pieces.columns, (F.col("_before") + F.col("_number")).alias("_rank"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{columns}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All documents cut into pieces and packed with the usual settings."""
    return pack(token_pieces(docs, tokenizer))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table, packed."""
    return packed_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_vocabulary(VOCABULARY).decode())
