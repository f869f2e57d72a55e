"""Text jobs against plain versions of the same rules, on rows made up here."""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from supplyscope.llm import byte_bpe, html_text, language_id, packing, quality_rules, repeats, simhash, word_lattice

ODD = [None, "", " \t\n", "one", "a b", "x" * 3000, "Ünï cödé 漢字 \x1c! a\xa0  b", "same words here", "same words here", "<|endoftext|> don't"]


def some_texts(seed=1, n=60, words=80):
    draw = random.Random(seed)
    return [" ".join(draw.choice("alpha beta gamma delta the of and to in".split()) + draw.choice(["", "", "s", "ed."]) for _ in range(draw.randint(1, words))) for _ in range(n)]


def test_bpe_equals_tiktoken_and_decodes():
    bpe = byte_bpe.codec(byte_bpe.read_vocabulary(byte_bpe.RANKS))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = ODD + some_texts() + ["ab" * 4000, " " * 300 + "z", "\0\0é" * 50]
    ids, counts = bpe.encode(texts)
    for text, one in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert one.tolist() == own.encode_ordinary(text or "")
        assert bpe.decode(one).decode() == (text or "")


def test_bpe_round_trip_in_spark(documents):
    ranks = byte_bpe.read_vocabulary(byte_bpe.RANKS)
    docs = documents(ODD)
    back = {r.doc_id: bytes(r.content).decode() for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()}
    assert back == {i: t or "" for i, t in enumerate(ODD)}
    assert byte_bpe.token_digests(docs.limit(0), ranks).count() == 0


def test_memo_limit_changes_no_result():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_vocabulary(byte_bpe.RANKS))
    texts = some_texts()
    whole = bpe.encode(texts)[0].tolist()
    bpe.memo = byte_bpe.ChunkMemo(bpe.chunks, limit=5)
    assert [i for t in texts for i in bpe.encode([t])[0].tolist()] == whole


def test_packing_is_gapless_and_whole(documents):
    tokenizer = packing.read_vocabulary(packing.VOCABULARY).decode()
    docs = documents(ODD + some_texts() + ["word " * 5000])
    rows = packing.packed_documents(docs, tokenizer).collect()
    encoder = packing.json_tokenizer(tokenizer).tokenizer
    lengths = {r.doc_id: len(encoder.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    total = Counter()
    places = {}
    for r in rows:
        total[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == 1024 or r.piece == 0
    assert total == lengths
    for one in places.values():
        one.sort()
        assert [o for o, _ in one] == [sum(n for _, n in one[:i]) for i in range(len(one))] and sum(n for _, n in one) <= 1024
    assert packing.packed_documents(docs.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("histogram, most", [({}, 0), ({1024: 3}, 3), ({400: 1000, 300: 999, 250: 1000}, 1002), ({600: 50, 424: 50}, 50)])
def test_packing_plan_uses_every_piece_once(histogram, most):
    plan, used = packing.packing_plan(histogram), Counter()
    for pattern, times in plan:
        assert sum(k * n for k, n in pattern.items()) <= 1024
        for length, copies in pattern.items():
            used[length] += copies * times
    assert used == histogram and sum(times for _, times in plan) <= most


def test_simhash_groups_equal_all_pairs(documents):
    texts = some_texts(n=30) + some_texts(n=30) + ODD + ["a b c d e f"] * 5
    texts += [t + " more" for t in texts[:20] if t]
    bits = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 3) for i in range(len(texts))]
    rows = {r.doc_id: r for r in simhash.simhash_groups(documents(texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{b:016x}" for b in bits]
    assert simhash.fingerprint(None) == 0
    assert simhash.one_per_group(documents([(1, "a b"), (1, "a b"), (2, "a b")])).count() == 1
    assert simhash.simhash_groups(documents(ODD).limit(0)).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(documents):
    a, b, c, d = "red green blue", "one two three", "up down left", "salt and pepper"
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (7, d), (9, d), (None, c), (3, None), (4, "")]
    kept = [(r.doc_id, r.text) for r in simhash.one_per_group(documents(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (3, None)], key=str)


def test_repeated_passages_equal_brute_force(documents):
    texts = some_texts(n=20, words=150)
    passage = " ".join(f"w{i}" for i in range(60))
    texts += [f"start {passage} end", f"{passage[:200]} {passage}", passage, "and " * 90, None, "", "short text"]
    texts += [texts[0], texts[0] + " tail"]
    split = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    rows = {r.doc_id: r for r in repeats.repeat_digests(documents(texts)).collect()}
    for i, words in enumerate(split):
        gone = {k for at in range(len(words) - 34) if windows[tuple(words[at : at + 35])] > 1 for k in range(at, at + 35)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(documents(texts).limit(0)).count() == 0


def test_lattice_adds_up_all_segmentations():
    pieces = word_lattice.pieces_of(word_lattice.read_vocabulary(word_lattice.VOCABULARY))
    words = ["the", "thereontion", "é漢", "", "x" * 90]

    def total(word):
        codes = np.array([[ord(c) for c in word_lattice.START + word]], np.int32)
        arcs = []
        pieces.forward(np.array([codes.shape[1]]), codes, pieces.weights, arcs)
        sums = [1.0] + [0.0] * codes.shape[1]
        for i, j, _, piece, times in arcs:
            sums[j] += sums[i] * np.exp(pieces.cost(piece, times, pieces.weights)[0])
        return np.log(sums[-1])

    assert np.allclose(pieces.marginals(words, pieces.weights), [total(w) for w in words])


def test_lattice_scores_every_row(documents, spark):
    texts = some_texts() + ODD
    docs = documents(texts).withColumn("held_out", language_id.held_out(language_id.F.col("doc_id"), 7, 2))
    rows = word_lattice.score_texts(docs, word_lattice.read_vocabulary(word_lattice.VOCABULARY)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.score < 0 and r.n_tokens == len((texts[r.doc_id] or "").encode().split()) + 1 for r in rows)


def test_quality_statistics_and_learned_rule(documents, spark):
    # Made-up junk: every word carries a mark.
    good = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(60)]
    texts = good + [" ".join(f"w{i}x{k}###" for k in range(60)) for i in range(60)] + ["a b c " * 40, *ODD]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(110)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, labels).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 120))
    assert rows[120].base_failed and rows[120].n_repeat_words == 120
    kept = quality_rules.good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 60
    assert quality_rules.quality_verdicts(docs, labels.limit(0)).where("kept").count() == 120
    assert quality_rules.quality_verdicts(docs.limit(0), labels).count() == 0


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    words = {"en": "the of and house there with".split(), "de": "der und nicht haus über schön".split()}
    rows = [(" ".join(draw.choice(words[lang]) for _ in range(20)), lang) for lang in words for _ in range(60)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict("there and the house")[0] == "en" and model.predict("nicht schön und")[0] == "de"
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)
    empty = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("word") == (None, None)


def test_copies_do_not_crowd_out_other_texts(spark):
    draw = random.Random(3)
    words = {"en": "the of and house there with".split(), "de": "der und nicht haus über schön".split()}
    rows = [(" ".join(draw.choice(words[lang]) for _ in range(20)), lang) for lang in words for _ in range(60)]
    copies = spark.range(30_000).selectExpr("'zzz qqq' AS text", "'en' AS lang")
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string").union(copies), sample=50)
    assert model.predict("there and the house")[0] == "en" and model.predict("nicht schön und")[0] == "de"


def test_main_text_of_a_page():
    # A page made up for the test.
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice"><p>We use cookies on this site and it is for the good of all who visit it each day.</p></div>
    <article><h1>Cats &amp; dogs</h1><p>The cat sat on the mat and it was
    the best of all the mats that were in the house.<p>Short.</p></article>
    <section id="comments"><p>I think that this is the best of the texts that I have read in a long time.</p></section></body>"""
    assert html_text.main_text(page) == "Cats & dogs\nThe cat sat on the mat and it was the best of all the mats that were in the house.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""
    assert html_text.main_text("<" * 2000 + "<a b='") is not None


#: A sentence made up for the tests, long enough to be known as running text.
SENTENCE = "The cat sat on the mat and it was the best of all the mats that were in the house."


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'class="has-sidebar"', 'id="pageWithNavbar"'])
def test_article_in_a_wrapper_named_like_another_part(wrapper):
    # Pages made up for the test.
    comments = f'<div id="comments"><article class="comment-body"><p>{SENTENCE}</p></article></div>'
    for page in (f"<main><p>{SENTENCE}</p></main>", f"<article><p>{SENTENCE}</p>{comments}</article>", f"<main><div {wrapper}><article><p>{SENTENCE}</p></article></div>{comments}</main>"):
        assert html_text.main_text(f'<body><div {wrapper}>{page}<div class="sidebar"><p>{SENTENCE}</p></div></div></body>') == SENTENCE
    for part in ("aside", "div hidden=''", "div role=navigation"):
        assert html_text.main_text(f"<{part}><article><p>{SENTENCE}</p></article></{part.split()[0]}>") == ""


@pytest.mark.parametrize("items", ["<dt>a<dd>b", "<tr><td>a"])
def test_menu_of_many_items_without_end_tags_closes(items):
    # A page made up for the test.
    assert html_text.main_text(f"<nav>{items * 5000}</nav><div><p>{SENTENCE}</p></div>") == SENTENCE


@pytest.mark.parametrize("part", ['<svg viewBox="0"/>', "<math/>", "<svg><path d=''>", "<button>Menu", "<object data=x>", "<select><option>a"])
@pytest.mark.parametrize("after", ["", "<svg><text>b</text></svg><button>b</button><object>b</object><select><option>b</select><math><mi>b</mi></math>"])
def test_text_after_elements_without_end_tags(part, after):
    # A page made up for the test.
    found = html_text.main_text(f"<body><div>{part}<p>{SENTENCE}</p></div><div><p>{SENTENCE}{after}</p></div></body>").split("\n")
    assert found[-2:] == [SENTENCE] * 2 and found[:-2] in ([], ["a"])


def test_paragraph_goes_on_after_a_control():
    # A page made up for the test.
    half = len(SENTENCE) // 2
    for part in ("<button><div>Share<a>x</div></button>", "<object data=x><p>a</p></object>", "<svg><foreignObject><p>a</p></foreignObject></svg>"):
        assert html_text.main_text(f"<p>{SENTENCE[:half]}{part}{SENTENCE[half:]}</p>") == SENTENCE
    assert html_text.main_text(f"<div><button>Menu</div><article><p>{SENTENCE}</p></article></button>") == SENTENCE


def test_articles_in_odd_but_common_pages_are_kept():
    """Made-up pages: a page builder's wrappers, one form around the page, an anchor without end, unlisted languages."""
    menu = "<div><a href=1>Home</a> <a href=2>News</a></div>"
    article = f"<div><p>{SENTENCE}</p></div>"
    assert html_text.main_text(f'<main><article><div class="builder-widget-container">{article}</div></article></main>') == SENTENCE
    assert html_text.main_text(f"<body><form action=x>{menu}{article}</form></body>") == SENTENCE
    assert html_text.main_text(f"<body>{article}<form><p>{SENTENCE}</p></form></body>") == SENTENCE
    assert html_text.main_text(f"<body><a name=top>{menu}{article}</body>") == SENTENCE
    assert html_text.main_text(f'<body>{article}<div class="post-comments">{article}</div></body>') == SENTENCE
    for text in ("В городе построят новый мост через реку, и жители очень рады этому решению властей.", "市政府宣布将在明年春天开始建设一座新的大桥，居民们对此表示欢迎。" * 3):
        assert html_text.main_text(f"<body>{menu}<div>{text}</div></body>") == text


def test_rules_are_learned_beyond_the_base_test(spark):
    """Made-up documents: shouted ones are bad and pass the base test, as do the good ones; short ones fail it."""
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    docs = [(i, text(80).upper() if i % 5 == 0 else text(10) if i % 5 == 1 else text(80)) for i in range(600)]
    labels = [(i, int(i % 5 > 1)) for i, _ in docs if i % 2]
    found = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert found == {i: i % 5 > 1 for i, _ in docs}


def test_few_and_long_words_sum_up_like_many(monkeypatch):
    pieces = word_lattice.pieces_of(word_lattice.read_vocabulary(word_lattice.VOCABULARY))
    draw = random.Random(9)
    words = ["".join(draw.choice("thestonéя漢 -") for _ in range(draw.randint(1, 30))) for _ in range(40)]
    monkeypatch.setattr(word_lattice, "FEW_WORDS", 0)
    sums, uses = pieces.marginals(words, pieces.weights), pieces.expected(words, pieces.weights)
    monkeypatch.setattr(word_lattice, "FEW_WORDS", 1000)
    assert np.allclose(pieces.marginals(words, pieces.weights), sums) and np.allclose(pieces.expected(words, pieces.weights), uses)
    start = time.process_time()
    pieces.expected(["abcde" * 40_000], pieces.weights)
    assert time.process_time() - start < 10


def test_windows_of_any_length_are_removed(documents):
    """Made-up texts that share a passage of 450 words."""
    draw = random.Random(3)
    fresh = lambda n: [f"{draw.randrange(10**9)}" for _ in range(n)]
    shared = fresh(450)
    texts = [fresh(100) + shared + fresh(50), shared + fresh(30), fresh(600)]
    for window in (35, 200, 400):
        kept = {r.doc_id: r.kept_text.split() for r in repeats.remove_repeats(documents([" ".join(t) for t in texts]), window).collect()}
        assert kept == {i: [w for w in t if w not in set(shared)] for i, t in enumerate(texts)}
