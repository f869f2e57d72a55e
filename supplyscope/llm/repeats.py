"""Removing word passages that occur more than once in a collection.

A window of words is repeated if the same words also start anywhere else.
Comparing all windows would move the whole collection several times, so they
are first gathered into runs: neighbouring windows whose smallest phrase hash
is the same.  Equal windows have equal smallest phrases, hence only runs whose
phrase recurs can hold a repeated window.  Runs that recur as a whole are
settled by that; only the windows of the others are counted one by one.

The confirmed passages then go to the documents.  Each share of the documents
compiles the passages it was sent into an Aho-Corasick automaton and streams
its texts through it, which finds every occurrence and the words it covers.
"""

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.chunks import slices
from supplyscope.session import fresh_folder

WINDOW = 35
PHRASE = 8
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Characters of passages in one automaton, which takes some fifty bytes for each.
AUTOMATON_CHARS = 1_500_000
BASE = 0x9E3779B97F4A7C15
#: Lowest bits of a run's place, which hold its number of windows and a mark.
COUNT_BITS = 24


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def joined_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` neighbouring hashes, by doubling."""
    out, done, power, span = None, 0, hashes, 1
    while span <= size:
        if size & span:
            part = power[done:]
            out = part if out is None else out[: len(part)] + part[: len(out)] * np.uint64(pow(BASE, done, 1 << 64))
            done += span
        if 2 * span <= size:
            power = power[:-span] + power[span:] * np.uint64(pow(BASE, span, 1 << 64))
        span *= 2
    return mixed(out[: max(0, len(hashes) - size + 1)])


def window_hashes(text: str, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of words, and of the smallest phrase in each."""
    words = text.encode("utf-8", "replace").split()
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    phrase = min(PHRASE, window)
    least, span, phrases = joined_hashes(hashes, phrase), 1, window - phrase + 1
    while 2 * span <= phrases:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if phrases > span:
        least = np.minimum(least[: len(least) - (phrases - span)], least[phrases - span :])
    return joined_hashes(hashes, window), least


def runs_of(windows: np.ndarray, phrases: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, phrase, hash of the whole run, and
    whether one of its windows recurs in the same text."""
    borders = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
    sizes = np.diff(np.append(borders, len(phrases)))
    parts = -(-sizes // longest)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(borders, parts) + within * longest
    count = np.minimum(longest, np.repeat(borders + sizes, parts) - first)
    # First and last window overlap, so together they fix every word of the run.
    whole = mixed(windows[first] * np.uint64(3) + mixed(windows[first + count - 1]) + count.astype(np.uint64))
    again = np.zeros(len(first), bool)
    ordered = np.sort(windows)
    if len(double := ordered[1:][ordered[1:] == ordered[:-1]]):
        again = np.add.reduceat(np.isin(windows, double), first) > 0
    return first, count, phrases[first], whole, again


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, spans): for each row key of (row, text) the first window and number
    of windows of every stretch of repeated windows, judged over all rows.

    Rows without a repeated window are left out."""
    spark = texts.sparkSession
    folder = fresh_folder(spark, "repeats")
    longest = min(window, window - min(PHRASE, window) + 1)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, out = batch.column(0).to_numpy(), []
            for key, text in zip(keys, batch.column(1)):
                windows, phrases = window_hashes(text.as_py() or "", window)
                if len(windows):
                    first, count, phrase, whole, again = runs_of(windows, phrases, longest)
                    out.append((np.full(len(first), key), first << COUNT_BITS | count << 1 | again, phrase.view(np.int64), whole.view(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["row", "place", "phrase", "whole"])

    texts.select("row", "text").mapInArrow(runs, "row bigint, place bigint, phrase bigint, whole bigint").write.parquet(f"{folder}/runs")
    every = spark.read.parquet(f"{folder}/runs")
    recurring = every.groupBy("phrase").agg(F.sum(F.col("place").bitwiseAND(F.lit(1)) + 1).alias("n")).where("n > 1").select("phrase")
    every.join(recurring, "phrase").write.parquet(f"{folder}/recurring")
    met = spark.read.parquet(f"{folder}/recurring")
    wholes = met.groupBy("phrase", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("one"))
    wholes.write.parquet(f"{folder}/wholes")
    wholes = spark.read.parquet(f"{folder}/wholes")
    settled = met.join(wholes.where("n > 1").select("phrase", "whole"), ["phrase", "whole"]).select("row", F.shiftright("place", COUNT_BITS).alias("first"), F.shiftright(F.col("place").bitwiseAND(F.lit((1 << COUNT_BITS) - 1)), 1).alias("count"))
    open_phrases = wholes.where("n = 1").select("phrase").distinct()
    # A settled run stands for all its copies with two votes for each of its windows.
    asked = wholes.join(open_phrases, "phrase").select("one.row", F.struct(F.col("one.place").alias("place"), (F.col("n") > 1).alias("settled")).alias("run"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, asked_runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                hashes, phrases = window_hashes(text.as_py(), window)
                place = asked_runs.values.field(0).to_numpy()
                votes = asked_runs.values.field(1).to_numpy(zero_copy_only=False)
                count = (place & ((1 << COUNT_BITS) - 1)) >> 1
                at = np.repeat((place >> COUNT_BITS) - (np.cumsum(count) - count), count) + np.arange(count.sum())
                out.append((np.full(len(at), key), at, hashes[at].view(np.int64), phrases[at].view(np.int64), np.repeat(np.where(votes, 2, 1), count)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["row", "first", "hash", "phrase", "votes"])

    per_row = asked.groupBy("row").agg(F.collect_set("run").alias("runs"))
    once = texts.select("row", "text").join(per_row.hint("shuffle_hash"), "row")
    once.mapInArrow(windows, "row bigint, first bigint, hash bigint, phrase bigint, votes bigint").write.parquet(f"{folder}/windows")
    counted = spark.read.parquet(f"{folder}/windows")
    repeated = counted.groupBy("hash", "phrase").agg(F.sum("votes").alias("n")).where("n > 1").select("hash", "phrase")
    single = counted.where("votes = 1").join(repeated, ["hash", "phrase"]).select("row", "first", F.lit(1).cast("bigint").alias("count"))
    return settled.unionByName(single).groupBy("row").agg(F.collect_set(F.struct("first", "count")).alias("spans"))


def passages(words: list[str], spans: np.ndarray, window: int) -> Iterator[str]:
    """Windows that together cover what ``spans`` (first, count) cover."""
    spans = spans[spans[:, 0].argsort()]
    ends = np.maximum.accumulate(spans.sum(axis=1))
    fresh = np.flatnonzero(np.append(True, spans[1:, 0] > ends[:-1]))
    for first, end in zip(spans[fresh, 0], ends[np.append(fresh[1:], len(spans)) - 1]):
        for at in {*range(first, end, window), end - 1}:
            yield " ".join(["", *words[at : at + window], ""])


def without_passages(texts: list[str | None], spans: list[np.ndarray | None], window: int = WINDOW) -> list[str | None]:
    """``texts`` without the words of any passage that ``spans`` point at."""
    out: list[str | None] = []
    found, known, size = [], {}, 0

    def flush() -> None:
        nonlocal found, known, size
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in known:
            automaton.add_word(passage)
        automaton.make_automaton()
        for text, words in found:
            out.append(cut(text, words, automaton, window) if known and text else text)
        found, known, size = [], {}, 0

    for text, span in zip(texts, spans):
        words = WORD.findall(text or "")
        if span is not None and len(span):
            for passage in passages(words, span, window):
                if passage not in known:
                    known[passage] = None
                    size += len(passage)
        found.append((text, words))
        if size > AUTOMATON_CHARS:
            flush()
    flush()
    return out


def cut(text: str, words: list[str], automaton: ahocorasick.Automaton, window: int) -> str:
    """``text`` without the words that passages of the automaton cover."""
    if len(words) < window:
        return text
    ends = [end for end, _ in automaton.iter(" ".join(["", *words, ""]))]
    if not ends:
        return text
    borders = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = np.searchsorted(borders, np.array(ends))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last + 1 - window, 1)
    np.add.at(change, last + 1, -1)
    covered = np.cumsum(change)[:-1] > 0
    keep = iter((~covered).tolist())
    return WORD.sub(lambda word: word[0] if next(keep) else "", text)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``kept_text``: ``text`` without repeated passages.

    Every word covered by a window of ``window`` words that also starts
    anywhere else, in the same text or another, is taken out, all occurrences
    alike; the white space around it stays.  Windows are judged on the input.
    Null texts stay null, and texts shorter than a window stay as they are.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    spans = repeated_windows(keyed.select(F.col("_row").alias("row"), "text"), window)

    @F.pandas_udf("string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.Series:
        places = [None if s is None else np.array([(x["first"], x["count"]) for x in s], np.int64).reshape(-1, 2) for s in spans]
        texts, out = texts.tolist(), []
        for a, b in slices(texts):
            out += without_passages(texts[a:b], places[a:b], window)
        return pd.Series(out, dtype=object)

    joined = keyed.join(spans.withColumnRenamed("row", "_row").withColumnRenamed("spans", "_spans").hint("shuffle_hash"), "_row", "left")
    return joined.withColumn("kept_text", kept("text", "_spans")).select(*docs.columns, "kept_text")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of words, of removed words, and the digest of the kept ones."""
    words = lambda column: F.array_remove(F.split(F.coalesce(F.col(column), F.lit("")), "[\\x20\\x09-\\x0D]+"), "")
    found = remove_repeats(docs.select("doc_id", "text")).select("doc_id", F.size(words("text")).cast("bigint").alias("n_words"), words("kept_text").alias("kept"))
    return found.select("doc_id", "n_words", (F.col("n_words") - F.size("kept")).alias("n_removed"), F.sha2(F.array_join("kept", " ").cast("binary"), 256).alias("kept_sha256"))


def repeat_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages it shares."""
    return repeat_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
