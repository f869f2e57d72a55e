"""Ranked search against a plain scan of all documents, on rows made up here."""

import math
import random
import re

import numpy as np

from supplyscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, best):
    held = [(i, plain_terms(t)) for i, t in docs]
    n, total = sum(1 for _, h in held if h), sum(len(h) for _, h in held)
    out = []
    for item, text in set(queries):
        scores = []
        for doc_id, words in held:
            score = 0
            for term in plain_terms(text):
                if tf := words.count(term):
                    df = sum(term in h for _, h in held)
                    m = 100 - 25 + 25 * len(words) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, _, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def made_up_documents():
    draw = random.Random(5)
    words = ["the", "of", "Été", "漢字", "naïve", "x1"] + [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(draw.choice(words[: draw.choice([6, 66])]) + draw.choice(["", ",", ".\n"]) for _ in range(draw.randint(0, 90)))) for i in range(150)]
    return docs + [(None, "the w1 w2"), (None, None), (900, ""), (901, "--- !"), (3, "w5 w5 of"), (902, "the " * 9000), (903, "W7_w8"), (904, "W7_w8")]


def test_ranking_equals_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "STEP", 16)
    docs = made_up_documents()
    queries = [(1, "the of of w1 w2 w3"), (2, None), (3, "W7! w8 the"), (4, "unseen"), (5, "été 漢字 w9 w9 w10 w11 x1 the"), (5, "été 漢字 w9 w9 w10 w11 x1 the"), (6, "the")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, "a", 0) for i, t in docs], "doc_id long, text string, n string, score int"),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int"),
        best=7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_ranking(docs, queries, 7)


def test_no_rows_give_no_ranking(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.rank_documents(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.rank_documents(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_sweep_equals_full_sums(monkeypatch):
    monkeypatch.setattr(lexical_search, "STEP", 64)
    draw = np.random.default_rng(3)
    for _ in range(60):
        size = int(draw.integers(1, 900))
        lists = []
        for share in draw.choice([0.01, 0.02, 0.3, 0.9], draw.integers(1, 9)):
            docs = np.flatnonzero(draw.random(size) < share)
            if len(docs):
                lists.append((docs, draw.integers(1, draw.choice([3, 1000]), len(docs))))
        full = np.zeros(size, np.int64)
        for docs, scores in lists:
            full[docs] += scores
        expected = [d for d in np.lexsort([np.arange(size), -full])[:20] if full[d]]
        found, scores = lexical_search.sweep(lists, size) if lists else (np.zeros(0, int), np.zeros(0, int))
        assert found.tolist() == expected and scores.tolist() == full[expected].tolist()
