"""Archives and vectors, on rows made up here."""

import gzip
import hashlib
import os

import numpy as np
import pytest

from supplyscope.llm import vectors, warc


def test_pages_come_back_from_archives(spark):
    big = "é" * 80
    rows = [(5, "u", big), (3, "u", big), (9, None, big), (1, "a", None), (2, "b", ""), (7, "x", "short"), (8, "x", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 7: None, 8: None}
    for i, _, html in rows:
        content = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_filters_and_foreign_archives(spark, scratch):
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    made = b"".join(
        b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:%d>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n" % (kind, i, len(block)) + block + b"\r\n\r\n"
        for i, kind in enumerate([b"request", b"response"])
    )
    with open(os.path.join(scratch, "a.warc"), "wb") as file:
        file.write(made)
    with open(os.path.join(scratch, "b.warc.gz"), "wb") as file:
        half = made.index(b"WARC/1.0", 10)
        file.write(gzip.compress(made[:half]) + gzip.compress(made[half:]))
    warc.register(spark)
    read = spark.read.format("warc").load(scratch)
    assert read.count() == 4
    assert [(r.record_id, bytes(r.payload)) for r in read.where("record_type = 'response'").collect()] == [("urn:1", b"body")] * 2


def test_vectors_link_as_all_pairs_do(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(40, 32))
    rows = [c + 0.05 * draw.normal(size=32) for c in centres for _ in range(4)] + [centres[0]] * 10
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [1.0, 2.0]]
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])], "vec_id long, embedding array<float>")
    unit = np.array(rows, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vectors.similar_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].component_id == np.flatnonzero(near[i])[0] for i in range(len(rows)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(len(rows), len(rows) + len(odd)))
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def test_records_packed_together_and_cut_archives(spark, scratch):
    """Made-up archives: three records in one member after an empty one, and one that ends too early."""
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: 6\r\n\r\nbody %d\r\n\r\n"
    three = b"".join(record % (i, i) for i in range(3))
    os.mkdir(f"{scratch}/whole")
    os.mkdir(f"{scratch}/cut")
    with open(f"{scratch}/whole/a.warc.gz", "wb") as file:
        file.write(gzip.compress(b"") + gzip.compress(three) + gzip.compress(record % (3, 3)))
    warc.register(spark)
    found = spark.read.format("warc").load(f"{scratch}/whole").orderBy("record_id").collect()
    assert [(r.record_id, bytes(r.payload)) for r in found] == [(f"urn:{i}", b"body %d" % i) for i in range(4)]
    for name, content in (("a.warc", three[:-8]), ("b.warc.gz", gzip.compress(three)[:-20])):
        with open(f"{scratch}/cut/{name}", "wb") as file:
            file.write(content)
        for read in (spark.read.format("warc").load(f"{scratch}/cut"), spark.read.format("warc").option("payload", "false").load(f"{scratch}/cut")):
            with pytest.raises(Exception, match="EOFError|end-of-stream"):
                read.collect()
        os.rename(f"{scratch}/cut/{name}", f"{scratch}/cut/{name}.done")
