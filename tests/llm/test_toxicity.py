"""Toxicity learned from document labels.  All texts and insults are made up for the test."""

import random

import numpy as np

from supplyscope.llm import toxicity

INSULTS = ["blorfhead", "zugnosed", "quimbrained"]


def made_up_documents(n, seed):
    """(text, label, offending sentences): random sentences, with insults in some of a third of the texts."""
    draw = random.Random(seed)
    words = [a + b for a in "ka lo mi ner tos vu".split() for b in "ban dil fer gon hap".split()]
    for _ in range(n):
        parts = [[draw.choice(words) for _ in range(draw.randint(3, 9))] for _ in range(draw.randint(1, 12))]
        bad = draw.sample(range(len(parts)), min(len(parts), draw.randint(1, 2))) if draw.random() < 0.35 else []
        for i in bad:
            parts[i].insert(draw.randint(0, len(parts[i])), draw.choice(INSULTS))
        yield ". ".join(" ".join(p) for p in parts) + ".", int(bool(bad)), sorted(" ".join(parts[i]) for i in bad)


def test_held_out_documents_and_their_sentences_are_found(spark):
    rows = list(made_up_documents(900, 1))
    docs = spark.createDataFrame([(i, t, "x", -1) for i, (t, _, _) in enumerate(rows)], "doc_id long, text string, offending string, toxic int")
    labels = spark.createDataFrame([(i, y, 9) for i, (_, y, _) in enumerate(rows) if i % 3] + [(5000, 1, 9), (6, None, 9)], "doc_id long, toxic int, score int")
    model = toxicity.learn_toxicity(docs, labels)
    right = whole = 0
    for row in toxicity.score_toxicity(docs, model).collect():
        text, label, bad = rows[row.doc_id]
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        if row.doc_id % 3 == 0:
            whole += 1
            right += row.predicted == label and sorted(text[s.start : s.start + s.length] for s in row.offending) == bad
    assert right >= 0.97 * whole


def test_odd_texts_are_scored_and_copies_do_not_starve_the_sample(spark):
    odd = [None, "", " \t", "... !", "word", "x" * 300_000, "Ünï 漢字。 blorfhead!"]
    rows = list(made_up_documents(400, 2))
    docs = [(i, t) for i, (t, _, _) in enumerate(rows)] + [(1000 + i, "the same harmless text") for i in range(3000)]
    labels = [(i, y) for i, (_, y, _) in enumerate(rows)] + [(1000 + i, 0) for i in range(3000)]
    model = toxicity.learn_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"), sample=150)
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame([*enumerate(odd), (None, "again"), (None, "again")], "doc_id long, text string"), model).collect()}
    assert [found[i].predicted for i in range(len(odd))] == [0, 0, 0, 0, 0, 0, 1]
    assert found[0].score == found[3].score == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in toxicity.score_toxicity(docs, model).collect()] == [0]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_sentence_features_depend_on_the_words_alone():
    one, two = toxicity.sentences("Some Words here. and more"), toxicity.sentences("...and MORE!  (some; words) HERE")
    split = lambda s: sorted(map(tuple, np.split(s.features, np.cumsum(s.sizes)[:-1])))
    assert split(one) == split(two)
    assert [(int(a), int(b)) for a, b in zip(one.start, one.end)] == [(0, 15), (17, 25)]
