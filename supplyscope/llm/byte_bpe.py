"""Byte-level BPE encoding and decoding with a public rank file.

Pieces of the split pattern are laid into padded matrices of similar byte
length.  In every round each row merges its leftmost pair of lowest rank; the
column that the merge frees is cut from the row, and rows without a pair left
drop out.  Pairs are looked up in an open-addressing hash table of numpy
arrays.  Very long pieces take the same merges from a heap, as a matrix would
cost the square of their length.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from supplyscope.llm.chunks import ChunkMemo, gather, slices

#: The split pattern that belongs to the rank files.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS = "byte_bpe_multi_50k.tiktoken"
LONGEST_ROW = 128
NONE = np.int32(2**31 - 1)


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slot = self.slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            here = self.keys[slot] == keys
            self.values[slot[here]] = values[here]
            keys, values, slot = keys[~here], values[~here], (slot[~here] + 1) & (len(self.keys) - 1)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids; ``NONE`` where the pair has none or either side is padding (-1)."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), (left.astype(np.int64) << 32) | right)
        slot = self.slot(keys)
        out, found = self.values[slot], self.keys[slot]
        out = np.where(found == keys, out, NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys >= 0))
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & (len(self.keys) - 1)
            found = self.keys[slot]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[hit]]
            on = ~hit & (found != -1)
            open_, slot = open_[on], slot[on]
        return out


class ByteBpe:
    """Encoder and decoder for the content of one ``.tiktoken`` rank file."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}
        size = max(self.ranks.values()) + 1
        words: list[bytes] = [b""] * size
        for word, i in self.ranks.items():
            words[i] = word
        self.token_lengths = np.fromiter(map(len, words), np.int64, size)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(words), np.uint8)
        self.byte_ids = np.fromiter((self.ranks[bytes([b])] for b in range(256)), np.int32, 256)
        pairs = [
            ((a << 32) | b, i)
            for word, i in self.ranks.items()
            for cut in range(1, len(word))
            if (a := self.ranks.get(word[:cut])) is not None and (b := self.ranks.get(word[cut:])) is not None
        ]
        self.table = PairTable(np.array([k for k, _ in pairs], np.int64), np.array([v for _, v in pairs], np.int32))
        self.pairs = dict(pairs)
        self.memo = ChunkMemo(self.chunks)

    def pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece of the split pattern."""
        out: list[np.ndarray] = [None] * len(pieces)
        rows: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = np.array([whole], np.int32)
            elif len(piece) > LONGEST_ROW:
                out[i] = self.long_piece(piece)
            else:
                rows.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, members in rows.items():
            flat = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in members), np.uint8)
            lengths = np.fromiter((len(pieces[i]) for i in members), np.int64, len(members))
            matrix = np.where(np.arange(width) < lengths[:, None], self.byte_ids[flat].reshape(-1, width), -1)
            self.merge_rows(matrix, np.array(members), out)
        return out

    def merge_rows(self, matrix: np.ndarray, members: np.ndarray, out: list[np.ndarray]) -> None:
        merged = self.table.find(matrix[:, :-1].ravel(), matrix[:, 1:].ravel()).reshape(len(matrix), -1)
        while len(matrix):
            at = merged.argmin(axis=1) if merged.shape[1] else np.zeros(len(matrix), np.int64)
            rows = np.arange(len(matrix))
            best = merged[rows, at] if merged.shape[1] else np.full(len(matrix), NONE)
            done = best == NONE
            if done.any():
                for i, row in zip(members[done], matrix[done]):
                    out[i] = row[row >= 0]
                on = ~done
                matrix, merged, members, at, best = matrix[on], merged[on], members[on], at[on], best[on]
                rows = rows[: len(matrix)]
                if not len(matrix):
                    return
            matrix[rows, at] = best
            keep = np.ones(matrix.shape, bool)
            keep[rows, at + 1] = False
            matrix = matrix[keep].reshape(len(matrix), -1)
            merged = merged[keep[:, 1:]].reshape(len(matrix), -1)
            left = at > 0
            merged[rows[left], at[left] - 1] = self.table.find(matrix[rows[left], at[left] - 1], best[left])
            right = at < merged.shape[1]
            merged[rows[right], at[right]] = self.table.find(best[right], matrix[rows[right], at[right] + 1])

    def long_piece(self, piece: bytes) -> np.ndarray:
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self.pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (m := self.pairs.get(ids[x] << 32 | ids[y])) is not None:
                    heapq.heappush(heap, (m, x, ids[x], ids[y]))
        out = np.array(ids, np.int32)
        return out[out >= 0]

    def chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, joined, and the number of ids of each."""
        split = [PATTERN.findall(chunk) for chunk in chunks]
        distinct = dict.fromkeys(p for one in split for p in one)
        ids = dict(zip(distinct, self.pieces([p.encode() for p in distinct])))
        parts = [ids[p] for one in split for p in one]
        counts = np.fromiter((sum(len(ids[p]) for p in one) for one in split), np.int64, len(split))
        return np.concatenate(parts), counts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and the number of ids of each."""
        return self.memo.texts(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes()


@lru_cache(maxsize=2)
def codec(content: bytes) -> ByteBpe:
    """One encoder per worker process, as its memo pays off over many tasks."""
    return ByteBpe(content)


def encode_texts(docs: DataFrame, ranks: bytes, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, token_ids) for every row; a null text counts as empty and has no ids.

    ``ranks`` is the content of a ``.tiktoken`` file, so executors need not
    reach the file itself.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids, counts = bpe.encode(texts[a:b])
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.ListArray.from_arrays(offsets, pa.array(ids))], ["id", "token_ids"])

    source = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encoded, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(ids: DataFrame, ranks: bytes, id_column: str = "doc_id") -> DataFrame:
    """(id, content) for rows of (id, token_ids); content holds the decoded bytes, none for a null list."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            lists = batch.column(1)
            content = [bpe.decode(lists[i].values.to_numpy()) if lists[i].is_valid else b"" for i in range(len(lists))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(content, pa.binary())], ["id", "content"])

    source = ids.select(ids[id_column].alias("id"), "token_ids")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(decoded, f"id {kind}, content binary").withColumnRenamed("id", id_column)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: the number of tokens, the digest of its ids as decimals
    joined by commas, and the digest of the bytes that the ids decode to."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        decimals = [f"{i}," for i in range(len(bpe.token_lengths))]
        widths = np.fromiter(map(len, decimals), np.int64, len(decimals))
        starts, digits = np.cumsum(widths) - widths, np.frombuffer("".join(decimals).encode(), np.uint8)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids, counts = bpe.encode(texts[a:b])
                named, decoded = [], []
                for one in np.split(ids, np.cumsum(counts)[:-1]):
                    named.append(hashlib.sha256(gather(digits, starts[one], widths[one]).tobytes()[:-1]).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(one)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(counts), pa.array(named), pa.array(decoded)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder``, else in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded with the multilingual rank file."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_vocabulary(RANKS))
