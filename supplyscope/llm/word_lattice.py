"""Log probability of texts under a subword lattice.

A word can be spelled by the pieces of an existing vocabulary in many ways.
The forward recursion adds up all of them in log space, so a word gets its
marginal probability rather than that of one segmentation.  The piece weights
start from the scores of the vocabulary and are refitted on all distinct
training words by the expected use of each piece.  Words seen in training are
also arcs of their own across the lattice; a discount on their counts is what
the spelled-out paths share.  A text is its words and one end.

Every distinct word is scored once.  The commonest words, a fixed number, are
looked up where the text is read; the others meet their scores in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.byte_bpe import NONE, PairTable, read_vocabulary
from supplyscope.llm.language_id import held_out
from supplyscope.session import fresh_folder

VOCABULARY = "piece_bpe_32k.model"
START = "▁"
DISCOUNT = 0.5
REFITS = 2
COMMON_WORDS = 200_000
#: Distinct words that a task counts before it hands them on.
FLUSH = 400_000
#: Fewer words of similar length than this are summed up one by one.
FEW_WORDS = 16


def log_sum(a: float, b: float) -> float:
    """The log of the sum of two numbers given by their logs."""
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


class Pieces:
    """The pieces of a sentencepiece file as a character trie.

    ``weights`` are natural logs of probabilities; one more piece stands for
    any byte, for characters that no piece covers."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = np.array([model.get_score(i) for i in usable])
        # Scores of merged vocabularies are ranks; probabilities fall about as their inverse.
        ranked = bool(len(scores)) and bool((scores == np.round(scores)).all())
        weights = np.append(-np.log(10 - scores) if ranked else scores, math.log(1e-4))
        self.weights = weights - np.logaddexp.reduce(weights)
        arcs: dict[tuple[int, int], int] = {}
        ends = {0: -1}
        for number, i in enumerate(usable):
            node = 0
            for char in model.id_to_piece(i):
                node = arcs.setdefault((node, ord(char)), len(arcs) + 1)
            ends[node] = number
        keys = np.fromiter((a << 32 | b for a, b in arcs), np.int64, len(arcs))
        self.table = PairTable(keys, np.fromiter(arcs.values(), np.int32, len(arcs)))
        self.ends = np.full(len(arcs) + 1, -1)
        self.ends[list(ends)] = list(ends.values())
        self.arcs, self.pieces = arcs, ends

    def groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length: their places, lengths and code points."""
        spelled = [START + word for word in words]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        order, at = np.argsort(lengths, kind="stable"), 0
        while at < len(order):
            wide = lengths[order[at]]
            end = min(np.searchsorted(lengths[order], wide * 1.25, side="right"), at + max(1, 400_000 // int(wide)))
            block = order[at:end]
            codes = np.frombuffer("".join(spelled[i] for i in block).encode("utf-32-le", "surrogatepass"), np.uint32)
            matrix = np.full((len(block), lengths[block[-1]]), -1, np.int32)
            matrix[np.arange(matrix.shape[1]) < lengths[block][:, None]] = codes
            yield block, lengths[block], matrix
            at = end

    def forward(self, lengths: np.ndarray, matrix: np.ndarray, weights: np.ndarray, arcs: list | None = None) -> np.ndarray:
        """Log probability of every prefix; ``arcs`` collects what was passed."""
        n, width = matrix.shape
        total = np.full((n, width + 1), -np.inf)
        total[:, 0] = 0
        for i in range(width):
            rows = np.flatnonzero(lengths > i)
            bare = rows
            node = np.zeros(len(rows), np.int32)
            for j in range(i, width):
                node = self.table.find(node, matrix[rows, j])
                on = node != NONE
                rows, node = rows[on], node[on]
                if not len(rows):
                    break
                piece = self.ends[node]
                if (some := piece >= 0).any():
                    passed = rows[some], piece[some], np.ones(some.sum())
                    self.pass_arc(total, i, j + 1, passed, weights, arcs)
                    if j == i:
                        bare = np.setdiff1d(bare, passed[0], assume_unique=True)
            if len(bare):
                codes = matrix[bare, i]
                sizes = 1.0 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
                self.pass_arc(total, i, i + 1, (bare, np.full(len(bare), len(weights) - 1), sizes), weights, arcs)
        return total

    @staticmethod
    def cost(piece: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
        byte = piece == len(weights) - 1
        return times * (weights[piece] - byte * math.log(256))

    def pass_arc(self, total: np.ndarray, i: int, j: int, arc: tuple, weights: np.ndarray, arcs: list | None) -> None:
        rows, piece, times = arc
        total[rows, j] = np.logaddexp(total[rows, j], total[rows, i] + self.cost(piece, times, weights))
        if arcs is not None:
            arcs.append((i, j, *arc))

    def arcs_from(self, codes: list[int], i: int, weights: list[float]) -> Iterator[tuple[int, int, int, float]]:
        """End, piece, uses and log weight of every piece that starts at ``i``."""
        node, spelled = 0, False
        for j in range(i, len(codes)):
            node = self.arcs.get((node, codes[j]), 0)
            if not node:
                break
            if (piece := self.pieces.get(node)) is not None:
                spelled = spelled or j == i
                yield j + 1, piece, 1, weights[piece]
        if not spelled:
            size = 1 + (codes[i] > 0x7F) + (codes[i] > 0x7FF) + (codes[i] > 0xFFFF)
            yield i + 1, len(weights) - 1, size, size * (weights[-1] - math.log(256))

    def long_word(self, codes: list[int], weights: list[float], uses: np.ndarray | None = None) -> float:
        """The same sums for a single word, in time that grows with its length
        alone; ``uses`` takes up how often each piece is expected."""
        before = [-math.inf] * len(codes) + [-math.inf]
        before[0] = 0.0
        for i in range(len(codes)):
            for j, _, _, cost in self.arcs_from(codes, i, weights):
                before[j] = log_sum(before[j], before[i] + cost)
        if uses is not None:
            rest = [-math.inf] * len(codes) + [0.0]
            for i in range(len(codes) - 1, -1, -1):
                for j, piece, times, cost in self.arcs_from(codes, i, weights):
                    rest[i] = log_sum(rest[i], cost + rest[j])
                    uses[piece] += times * math.exp(before[i] + cost + rest[j] - before[-1])
        return before[-1]

    def marginals(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability over all segmentations."""
        out, listed = np.zeros(len(words)), weights.tolist()
        for block, lengths, matrix in self.groups(words):
            if len(block) < FEW_WORDS:
                out[block] = [self.long_word(row[:n].tolist(), listed) for row, n in zip(matrix, lengths)]
                continue
            out[block] = self.forward(lengths, matrix, weights)[np.arange(len(block)), lengths]
        return out

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of all words."""
        uses, listed = np.zeros(len(weights)), weights.tolist()
        for block, lengths, matrix in self.groups(words):
            if len(block) < FEW_WORDS:
                for row, n in zip(matrix, lengths):
                    self.long_word(row[:n].tolist(), listed, uses)
                continue
            arcs: list = []
            before = self.forward(lengths, matrix, weights, arcs)
            rest = np.full(before.shape, -np.inf)
            rest[np.arange(len(block)), lengths] = 0
            whole = before[np.arange(len(block)), lengths]
            for i, j, rows, piece, times in sorted(arcs, key=lambda a: -a[0]):
                path = self.cost(piece, times, weights) + rest[rows, j]
                rest[rows, i] = np.logaddexp(rest[rows, i], path)
                uses += np.bincount(piece, times * np.exp(before[rows, i] + path - whole[rows]), len(uses))
        return uses


@lru_cache(maxsize=1)
def pieces_of(content: bytes) -> Pieces:
    """One trie per worker process."""
    return Pieces(content)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, known, total): occurrences in training rows and in all rows.

    ``docs`` has the columns text and held_out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> Iterator[pa.RecordBatch]:
            for held, counter in enumerate(counts):
                n = pa.array(counter.values(), pa.int64())
                known = pa.array(np.zeros(len(counter), np.int64)) if held else n
                yield pa.RecordBatch.from_arrays([pa.array(list(counter), pa.binary()).cast(pa.string()), known, n], ["word", "known", "total"])
                counter.clear()

        for batch in batches:
            for text, held in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[bool(held)].update(words_of(text.as_py()))
                if len(counts[0]) + len(counts[1]) > FLUSH:
                    yield from flush()
        yield from flush()

    partial = docs.select("text", "held_out").mapInArrow(counted, "word string, known bigint, total bigint")
    return partial.groupBy("word").agg(F.sum("known").alias("known"), F.sum("total").alias("total"))


def refit(words: DataFrame, vocabulary: bytes, weights: np.ndarray) -> np.ndarray:
    """New piece weights from the expected use over all distinct training words."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(weights))
        for batch in batches:
            uses += pieces_of(vocabulary).expected(batch.column(0).to_pylist(), weights)
        some = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(uses[some])], ["piece", "uses"])

    rows = words.where("known > 0").select("word").mapInArrow(used, "piece bigint, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
    total = np.full(len(weights), 0.1)
    for r in rows:
        total[r["piece"]] += r["uses"]
    return np.log(total / total.sum())


def score_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per row of (doc_id, text, held_out) its log10 probabilities.

    Learns from rows that are not held out.  ``base_score`` is that of single
    words with one added to every count, ``score`` that of the lattice.  A null
    text has no words, only its end.  Without training rows all words are
    spelled out.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "lattice")
    word_counts(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    train_docs = docs.where(~F.col("held_out")).count()
    seen = words.agg(F.sum("known"), F.count_if(F.col("known") > 0)).first()
    tokens, distinct = (seen[0] or 0) + train_docs, seen[1] + (train_docs > 0)
    weights = pieces_of(vocabulary).weights
    for _ in range(REFITS if seen[1] else 0):
        weights = refit(words, vocabulary, weights)
    base_of = lambda count: np.log10((count + 1) / (tokens + distinct + 1))
    spare = (DISCOUNT * seen[1] + 1) / (tokens + 1)
    end_score = math.log10((train_docs or 1) / (tokens + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(1).to_numpy()
            spelled = pieces_of(vocabulary).marginals(batch.column(0).to_pylist(), weights) + math.log(spare)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(known - DISCOUNT, 0) / (tokens + 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base_of(known)), pa.array(np.logaddexp(spelled, whole) / math.log(10))], ["word", "known", "total", "base", "score"])

    words.mapInArrow(scored, "word string, known bigint, total bigint, base double, score double").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    steps = sorted(scores.groupBy(F.floor(F.log2("total") * 8).alias("step")).count().collect(), reverse=True)
    least, room = math.inf, COMMON_WORDS
    for step, count in steps:
        room -= count
        if room < 0:
            break
        least = step
    common = scores.where(F.floor(F.log2("total") * 8) >= (least if steps and least < math.inf else 1e9)).select("word", "known", "base", "score").toArrow()
    listed = common.column("word").combine_chunks() if common.num_rows else pa.array([], pa.string())
    values = np.stack([common.column("known").to_numpy() > 0, common.column("base").to_numpy(), common.column("score").to_numpy()], axis=1).astype(float)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {word: i for i, word in enumerate(listed.cast(pa.binary()).to_pylist())}
        table, row = np.vstack([values, np.zeros(3)]), TaskContext.get().partitionId() << 33
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, held in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2))):
                found = words_of(text)
                at = [index.get(w, -1) for w in found]
                sums = table[at].sum(axis=0) if at else np.zeros(3)
                # A key with a space is no word, so the text's own row meets nothing in the join.
                out.append((row, b" %d" % row, len(found), doc_id, held, int(sums[0]), sums[1], sums[2]))
                if -1 in at:
                    out += [(row, w, n, None, None, 0, 0.0, 0.0) for w, n in Counter(w for w, i in zip(found, at) if i < 0).items()]
                row += 1
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.float64()))]
            columns[1] = columns[1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, ["row", "word", "n", "doc_id", "held_out", "own_known", "own_base", "own_score"])

    parts = docs.select("doc_id", "text", "held_out").mapInArrow(summed, "row bigint, word string, n bigint, doc_id bigint, held_out boolean, own_known bigint, own_base double, own_score double")
    met = parts.join(scores, "word", "left")
    own = F.col("held_out").isNotNull()
    rest = lambda value: F.coalesce(F.sum(F.when(~own, F.col("n") * value)), F.lit(0))
    per_text = met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        (F.max(F.when(own, F.col("n"))) + 1).alias("n_tokens"),
        (F.sum("own_known") + rest((F.col("known") > 0).cast("bigint")) + int(train_docs > 0)).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.sum("own_base") + rest(F.col("base")) + float(base_of(train_docs))).alias("base_score"),
        (F.sum("own_score") + rest(F.col("score")) + end_score).alias("score"),
    )
    return per_text.drop("row")


def score_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by what six sevenths of them teach."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", held_out(F.col("doc_id"), 7, 2).alias("held_out"))
    return score_texts(docs, read_vocabulary(VOCABULARY))
