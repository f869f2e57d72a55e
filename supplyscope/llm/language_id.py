"""Language identification by multinomial logistic regression.

Features are hashed character n-grams of one to three letters with TF-IDF
weights.  Document frequencies are counted over all training documents; the
weights are fitted on a bounded sample per language with
follow-the-regularised-leader steps, whose elastic net keeps them sparse.  A
temperature fitted on held-back sample documents calibrates the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 15
#: Expected number of different sample texts of one language.
SAMPLE = 600


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point: its lower-case form if a letter, else 0."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def ngrams(text: str | None) -> list[np.ndarray]:
    """Hashed letter n-grams of the whole text; runs of other characters count
    as one space.  None when the text has no letter."""
    codes = letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    if not codes.any():
        return []
    grams, key = [], codes
    for n in range(3):
        if n:
            key = key[:-1] * np.uint32(0x01000193) + codes[n:]
        mixed = (key + np.uint32(n)) * np.uint32(0x9E3779B1)
        grams.append((mixed >> np.uint32(17)).astype(np.int32))
    return grams


@dataclass
class LanguageModel:
    """Weights per n-gram and language, with the IDF already multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str | None, float | None]:
        """The likeliest language and its probability; ``und`` and 0 without a
        letter, nulls if no language was learned."""
        if not (grams := ngrams(text)):
            return UNKNOWN, 0.0
        if not self.languages:
            return None, None
        size = sum(map(len, grams))
        total = self.bias.astype(float)
        for gram in grams:
            for a in range(0, len(gram), 1 << 16):
                total = total + self.weights[gram[a : a + (1 << 16)]].sum(axis=0) / size
        odds = np.exp((total - total.max()) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows each feature occurs, and the number of rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                present = np.zeros(FEATURES, bool)
                for gram in ngrams(text.as_py()):
                    present[gram] = True
                seen += present
            rows += batch.num_rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(seen[some], rows))], ["feature", "n"])

    found = texts.mapInArrow(counted, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    features, n = found.column(0).to_numpy(), found.column(1).to_numpy()
    out = np.zeros(FEATURES, np.int64)
    out[features[features >= 0]] = n[features >= 0]
    return out, int(n[features < 0].sum())


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 5, alpha: float = 0.5, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """(features, classes) weights from sparse rows of (features, values)."""
    z, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((1 + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for row in order.permutation(len(rows)):
            at, values = rows[row]
            now = weights(at)
            scores = values @ now
            odds = np.exp(scores - scores.max())
            slope = odds / odds.sum()
            slope[labels[row]] -= 1
            change = values[:, None] * slope
            step = (np.sqrt(squares[at] + change**2) - np.sqrt(squares[at])) / alpha
            z[at] += change - step * now
            squares[at] += change**2
    return weights(np.arange(FEATURES))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from the columns ``text`` and ``lang``; rows where either is null
    teach nothing.  The weights are fitted on about ``sample`` different texts of
    each language, drawn by their hash; a rarer language gives all it has.  The
    copies of a text count once there, however many they are."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang", F.xxhash64("text").alias("key"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "key").distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    seen, total = document_frequencies(rows.select("text"))
    idf = np.log((1 + total) / (1 + seen)) + 1
    drawn = F.lit(False)
    for language, n in counts.items():
        highest = min(1 << 64, (sample << 64) // n) - (1 << 63) - 1
        drawn = drawn | ((F.col("lang") == language) & (F.col("key") <= F.lit(highest).cast("bigint")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = set()
        for batch in batches:
            at, values, new = [], [], []
            for row, one in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if one not in taken:
                    taken.add(one)
                    new.append(row)
            batch = batch.take(pa.array(new, pa.int64()))
            for text in batch.column(0):
                grams = ngrams(text.as_py())
                some, n = np.unique(np.concatenate(grams), return_counts=True) if grams else (np.zeros(0, np.int32), np.zeros(0))
                at.append(some)
                values.append(n / max(1, n.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))], ["lang", "key", "at", "share"])

    once = rows.where(drawn).mapInArrow(features, "lang string, key bigint, at array<int>, share array<double>").dropDuplicates(["lang", "key"])
    found = once.toArrow().sort_by([("lang", "ascending"), ("key", "ascending")])
    labels = np.searchsorted(languages, found.column("lang").to_numpy(zero_copy_only=False).astype(str)) if found.num_rows else np.zeros(0, int)
    # Document values are shares of the text times IDF, on a scale where steps of about one suit them.
    data = [(a.values.to_numpy(), s.values.to_numpy() * idf[a.values.to_numpy()] * 10) for a, s in zip(found.column("at"), found.column("share"))]
    held = np.arange(len(data)) % 5 == 0
    if len(data) < 20:
        held[:] = False
    train = [x for x, h in zip(data, held) if not h]
    weights = fit_ftrl(train, labels[~held], len(languages))
    scores = np.array([v @ weights[a] for a, v in (x for x, h in zip(data, held) if h or not held.any())]).reshape(-1, len(languages))
    truth = labels[held] if held.any() else labels

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1, keepdims=True)
        return float((np.log(np.exp(scaled - top).sum(axis=1)) + top[:, 0] - scaled[np.arange(len(truth)), truth]).sum())

    temperature = min(np.geomspace(0.05, 5, 60), key=loss) if len(truth) else 1.0
    return LanguageModel(languages, (weights * idf[:, None] * 10).astype(np.float32), np.zeros(len(languages)), float(temperature))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    ``lang_pred`` is ``und`` with score 0 when the text is null or has no
    letter, and null when the model knows no language.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_predicted", predicted(F.col("text"))).select(*[docs[c] for c in docs.columns], "_predicted.lang_pred", "_predicted.score")


def documents_in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is clear, learned from their own ``lang``.

    Texts without a letter go, and those whose likeliest language scores below
    ``least_score``.  If no row names its language, only the former go."""
    found = predict_languages(docs.select(F.struct(*docs.columns).alias("document"), "text"), learn_languages(docs))
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)
    return found.where(F.coalesce(clear, F.lit(True))).select("document.*")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether the row belongs to the fold that models must not learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
