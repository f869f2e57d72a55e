"""Ranked lexical search: the documents that share the most telling terms with each query.

The documents are read once into an index of the terms that queries hold.  It
is searched in blocks of documents, so nothing grows with the collection but
the number of blocks.  Within a block a query's terms are either short lists or
long ones.  The short lists are summed term by term into accumulators.  These
then count as one more list with a known greatest score, beside the long lists,
and all of them are read document by document in one sweep: what cannot reach
the best scores found so far is skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.session import stored

#: Results per query.
BEST = 20
#: Documents that are searched together, and how many of them one step of the sweep covers.
BLOCK, STEP = 1 << 16, 1 << 13
#: Characters of query texts that are searched for in one pass over the documents.
PASS_CHARS = 5_000_000
#: A list is short if it holds at most one document in so many.
SHORT = 32

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_TERM_BYTES = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))

_INDEX = "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"
_FOUND = "query int, doc_id bigint, score bigint"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for null."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class Query:
    """Distinct terms by their number in the vocabulary, and how often the query holds each."""

    terms: np.ndarray
    repeats: np.ndarray


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """A row per document: its number of terms ``n``, and the terms of the
    vocabulary that it holds with their counts."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, held, counts, ends = [], [], [], [0]
            for text in batch.column(1).cast(pa.binary()):
                words = terms(text.as_py())
                n.append(len(words))
                found = {vocabulary[w]: c for w, c in Counter(words).items() if w in vocabulary}
                held.extend(found)
                counts.extend(found.values())
                ends.append(len(held))
            at = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(v, t)) for v, t in ((held, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(indexed, _INDEX)


def sweep(lists: list[tuple[np.ndarray, np.ndarray]], size: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents of a block by summed score, as (documents, scores).

    Each list holds ascending document numbers below ``size`` and their positive
    scores.  Of equal scores the smaller numbers win."""
    short = [x for x in lists if len(x[0]) * SHORT <= size]
    lists = [x for x in lists if len(x[0]) * SHORT > size]
    top_docs, top_scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    if short:
        docs, place = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, place, np.concatenate([s for _, s in short]))
        lists.append((docs, sums))
        if len(sums) >= best:
            # Long lists only add to these sums, so that many documents reach the least of the best sums.
            least = int(np.partition(sums, len(sums) - best)[len(sums) - best])
    lists.sort(key=lambda x: int(x[1].max()))
    bounds = np.cumsum([int(s.max()) for _, s in lists])
    edges = np.arange(0, size + STEP, STEP)
    cuts = [np.searchsorted(d, edges) for d, _ in lists]
    for step in range(len(edges) - 1):
        # Documents that stand only in the lists before ``first`` cannot reach the least score.
        first = int(np.searchsorted(bounds, least))
        parts = [(d[c[step] : c[step + 1]], s[c[step] : c[step + 1]]) for (d, s), c in zip(lists, cuts)]
        if first == len(parts) or not any(len(d) for d, _ in parts[first:]):
            continue
        sums = np.zeros(STEP, np.int64)
        for docs, scores in parts[first:]:
            sums[docs - edges[step]] += scores
        near = np.flatnonzero(sums)
        sums = sums[near]
        for at in range(first - 1, -1, -1):
            may = sums + bounds[at] >= least
            near, sums = near[may], sums[may]
            docs, scores = parts[at]
            if len(near) and len(docs):
                place = np.minimum(np.searchsorted(docs, near + edges[step]), len(docs) - 1)
                sums = sums + np.where(docs[place] == near + edges[step], scores[place], 0)
        top_docs = np.concatenate([top_docs, near + edges[step]])
        top_scores = np.concatenate([top_scores, sums])
        order = np.lexsort([top_docs, -top_scores])[:best]
        top_docs, top_scores = top_docs[order], top_scores[order]
        if len(order) == best:
            least = max(least, int(top_scores[-1]))
    return top_docs, top_scores


def search_index(index: DataFrame, queries: list[Query], weights: np.ndarray, documents: int, length: int, best: int = BEST) -> DataFrame:
    """(query, doc_id, score): the best documents of every block for each query."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK:
                yield from search_block(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
        if rows:
            yield from search_block(pa.Table.from_batches(waiting))

    def search_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        block = block.sort_by([("doc_id", "ascending")]).combine_chunks()
        held, counts = (block.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        docs = np.repeat(np.arange(block.num_rows), block.column("terms").combine_chunks().value_lengths().to_numpy())
        rest = 100 - 25 + 25 * block.column("n").to_numpy() * documents // max(1, length)
        scores = weights[held] * (1_000_000_000 * counts // (1000 * counts + 12 * rest[docs]))
        useful = scores > 0
        held, docs, scores = held[useful], docs[useful], scores[useful]
        order = np.argsort(held, kind="stable")
        held, docs, scores = held[order], docs[order], scores[order]
        for number, query in enumerate(queries):
            starts, ends = np.searchsorted(held, query.terms), np.searchsorted(held, query.terms, "right")
            lists = [(docs[a:b], scores[a:b] * r) for a, b, r in zip(starts, ends, query.repeats) if b > a]
            if lists:
                found, sums = sweep(lists, block.num_rows, best)
                columns = [pa.array(np.full(len(found), number, np.int32)), block.column("doc_id").take(pa.array(found)).combine_chunks(), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return index.mapInArrow(searched, _FOUND)


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are
    ignored.  A term is a run of letters, digits and non-ASCII characters, with
    A-Z lower-cased.  Null and empty texts have none: such documents are never
    found, such queries find nothing.  Equal scores rank by doc_id, nulls first.
    Rows that repeat a doc_id each rank on their own; a query that repeats
    another row whole is answered once.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", "text").distinct()
    passes = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    return reduce(DataFrame.unionByName, [_one_pass(spark, docs, asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p), best) for p in range(passes)])


def _one_pass(spark: SparkSession, docs: DataFrame, asked: DataFrame, best: int) -> DataFrame:
    rows = asked.collect()
    counted = [Counter(terms((r["text"] or "").encode())) for r in rows]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    queries = [Query(np.array([vocabulary[t] for t in c], np.int32), np.array([*c.values()], np.int64)) for c in counted]
    index = stored(index_documents(docs, vocabulary), "term-index")
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r["term"]: r["count"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    found = search_index(index.where(F.size("terms") > 0), queries, weights, documents, length, best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
