"""Toxic documents and their offending sentences, learned from document labels.

A document is a bag of sentences of which only the bag is labelled.  Every
sentence gets a probability of offending from the words in it, and a document is
toxic unless all its sentences are harmless (noisy-or).  The word weights are
trained through that rule from the labels of whole documents, so that they come
to single out the sentences that earn a document its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.language_id import held_out, letters
from supplyscope.session import stored

FEATURE_BITS = 18
#: Word beginnings that count beside the whole word, so that inflected forms share what is learned.
STEMS = (4, 5, 6, 7)
#: Expected number of different texts of each label that the weights are fitted on, and the longest text that may be drawn.
SAMPLE, SAMPLE_CHARS = 2500, 100_000
#: Characters that end a sentence.
ENDS = np.array([ord(c) for c in ".!?\n\r…。！？"], np.uint32)
_BASE = 0x01000193


@dataclass
class Sentences:
    """The sentences of one text that hold a word."""

    features: np.ndarray  # of all sentences in turn, each once
    sizes: np.ndarray  # features of each sentence
    start: np.ndarray  # of its first word, in characters
    end: np.ndarray  # after its last word


def sentences(text: str | None) -> Sentences:
    """The hashed words and word beginnings of every sentence of the text."""
    raw = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    codes = letters()[raw]
    inside = codes > 0
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Sentences(none, none, none, none)
    length = end - start
    powers = np.cumprod(np.concatenate([[1], np.full(int(length.max()) - 1, _BASE)]).astype(np.uint32), dtype=np.uint32)
    ends = np.cumsum(length)
    place = np.arange(ends[-1]) - np.repeat(ends - length, length)
    sums = np.concatenate([[0], np.cumsum(codes[inside] * powers[place], dtype=np.uint32)]).astype(np.uint32)
    first = ends - length
    sentence = np.cumsum(np.isin(raw, ENDS))[start]
    found, owners = [], []
    for number, size in enumerate((None, *STEMS)):
        some = slice(None) if size is None else length >= size
        hashed = sums[ends if size is None else first[some] + size] - sums[first[some]]
        found.append(((hashed ^ (hashed >> np.uint32(15))) + np.uint32(number)) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS))
        owners.append(sentence[some])
    pairs = np.unique(np.concatenate(owners).astype(np.int64) << FEATURE_BITS | np.concatenate(found))
    _, opens = np.unique(sentence, return_index=True)
    closes = np.append(opens[1:], len(start)) - 1
    sizes = np.unique(pairs >> FEATURE_BITS, return_counts=True)[1]
    return Sentences((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), sizes, start[opens], end[closes])


@dataclass
class ToxicityModel:
    """A weight per feature, and the score of a sentence without any."""

    weights: np.ndarray
    bias: float

    def odds(self, found: Sentences) -> np.ndarray:
        """The log odds of each sentence to offend."""
        return np.add.reduceat(self.weights[found.features], np.cumsum(found.sizes) - found.sizes) + self.bias if len(found.sizes) else np.zeros(0)


def noisy_or(odds: np.ndarray) -> float:
    """The probability that at least one sentence offends; 0 without sentences."""
    return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def fit_noisy_or(features: np.ndarray, sizes: np.ndarray, bags: np.ndarray, labels: np.ndarray, importance: np.ndarray, steps: int = 120, rate: float = 0.1, l1: float = 1e-4) -> ToxicityModel:
    """Weights that make the noisy-or of each bag's sentences match its label.

    ``sizes`` are features per sentence and ``bags`` sentences per document, in
    order.  Features of fewer than three documents are left out.  Adam steps over
    all documents, each followed by a pull of the weights towards zero."""
    whole = np.zeros(1 << FEATURE_BITS, np.float32)
    if not len(bags):
        return ToxicityModel(whole, -20.0)
    owner = np.repeat(np.repeat(np.arange(len(bags)), bags), sizes)
    present = np.unique(features.astype(np.int64) * len(bags) + owner) // len(bags)
    kept = np.bincount(present, minlength=1 << FEATURE_BITS) >= 3
    numbers = np.cumsum(kept) - 1
    sentence = np.repeat(np.arange(len(sizes)), sizes)[kept[features]]
    at = numbers[features[kept[features]]]
    bag = np.repeat(np.arange(len(bags)), bags)
    share = importance / importance.sum()
    weights = np.append(np.zeros(int(kept.sum())), -4.0)  # the last one is the bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = np.bincount(sentence, weights[at], len(sizes)) + weights[-1]
        total = np.maximum(np.bincount(bag, np.logaddexp(0, odds), len(bags)), 1e-9)
        pull = np.where(labels > 0, -1 / np.expm1(np.minimum(total, 500)), 1.0) * share
        slope = pull[bag] / (1 + np.exp(-odds))
        change = np.append(np.bincount(at, slope[sentence], len(weights) - 1), slope.sum())
        mean = 0.9 * mean + 0.1 * change
        spread = 0.99 * spread + 0.01 * change**2
        pace = rate / (np.sqrt(spread / (1 - 0.99**step)) + 1e-5)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - pace[:-1] * l1, 0)
    whole[kept] = weights[:-1]
    return ToxicityModel(whole, float(weights[-1]))


def draw_texts(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(doc_id, key, toxic, importance): about ``sample`` different texts of each
    label, drawn by their hash, whatever the number of their copies.  The
    importance of a text is how many it stands for."""
    hashed = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", F.xxhash64("text").alias("key"))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = stored(hashed.join(known, "doc_id").groupBy("toxic", "key").agg(F.min("doc_id").alias("doc_id")), "labelled-texts")
    drawn, importance = F.lit(False), F.lit(1.0)
    for row in texts.groupBy("toxic").count().collect():
        highest = min(1 << 64, (sample << 64) // row["count"]) - (1 << 63) - 1
        same = F.col("toxic") == row["toxic"]
        drawn = drawn | (same & (F.col("key") <= F.lit(highest).cast("bigint")))
        importance = F.when(same, F.lit(max(1.0, row["count"] / sample))).otherwise(importance)
    return texts.where(drawn).select("doc_id", "key", "toxic", importance.alias("importance"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    The weights are fitted on about ``sample`` different texts of each label, of
    up to ``SAMPLE_CHARS`` characters.  Rows without text or label teach nothing."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sentences(t.as_py()) for t in batch.column(3)]
            lists = [pa.array([f.features for f in found], pa.list_(pa.int32())), pa.array([f.sizes for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], ["key", "toxic", "importance", "features", "sizes"])

    chosen = draw_texts(docs, labels, sample)
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text").join(F.broadcast(chosen), ["doc_id", "key"]).select("key", "toxic", "importance", "text")
    rows = texts.mapInArrow(featured, "key bigint, toxic int, importance double, features array<int>, sizes array<bigint>").dropDuplicates(["toxic", "key"]).toArrow()
    rows = rows.sort_by([("toxic", "ascending"), ("key", "ascending")]).combine_chunks()
    features, sizes = (rows.column(c).combine_chunks() if rows.num_rows else pa.array([[]], pa.list_(pa.int64())) for c in ("features", "sizes"))
    bags = sizes.value_lengths().to_numpy() if rows.num_rows else np.zeros(0, int)
    return fit_noisy_or(features.flatten().to_numpy(), sizes.flatten().to_numpy(), bags, rows.column("toxic").to_numpy(), rows.column("importance").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted, offending) for every row of ``docs``.

    ``score`` is the probability that the document is toxic, from its whole text
    alone, and ``predicted`` is 1 from ``least`` on.  ``offending`` lists the
    sentences that reach ``least`` by themselves: place of the first word and
    length, in characters, and score.  Null texts and texts without a word score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start:int,length:int,score:double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = sentences(text)
            odds = shared.value.odds(found)
            chances = 1 / (1 + np.exp(-odds))
            rows.append((noisy_or(odds), [{"start": int(found.start[i]), "length": int(found.end[i] - found.start[i]), "score": float(chances[i])} for i in np.flatnonzero(chances >= least)]))
        return pd.DataFrame(rows, columns=["score", "offending"])

    found = docs.select("doc_id", scored("text").alias("found"))
    return found.select("doc_id", "found.score", (F.col("found.score") >= least).cast("int").alias("predicted"), "found.offending")


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fold = held_out(F.col("doc_id"), 5, 0)
    model = learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~fold))
    return score_toxicity(docs, model).select("doc_id", fold.alias("held_out"), "score", "predicted", "offending")
