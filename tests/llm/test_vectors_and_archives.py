"""Exact search against all pairs, and web archives against their pages."""

import gzip
import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import nearest, warc
from paddock.session import scratch_path


def test_best_products_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES_PER_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.05 * (i % 3)).round(2).tolist()) for i in range(500)]
    odd = [(1000, None), (1001, [1.0, None] * 4), (1002, [math.inf] * 8), (1003, [math.nan] * 8), (None, [1.0] * 8), (1100, [1.0, 2.0]), (1004, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    found = nearest.top_products(nearest.whole_vectors(table), F.col("vec_id") % 10 == 0)
    vectors = np.array([np.floor(1024 * np.array(v, np.float32).astype(float)) for _, v in rows]).astype(int)
    scores = vectors @ vectors.T
    expected = {(q, n + 1, int(j), int(scores[q, j])) for q in range(0, 500, 10)
                for n, j in enumerate([j for j in np.lexsort((np.arange(500), -scores[q])) if j != q][:10])}
    assert {tuple(r) for r in found.collect()} == expected


def test_archives_return_their_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    long, short = "é<p>line</p>\r\n\r\n" * 700, "tiny"
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n" * 30), (8, "u", long + "x")]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, size int").repartition(2)
    archives = warc.write_archives(warc.page_chunks(table), scratch_path(spark, "warc-test")).persist()
    rows = warc.read_archives(archives).collect()
    for page, _, html in pages:
        own, raw = sorted((r for r in rows if r.page_id == page), key=lambda r: r.chunk), (html or "").encode()
        last = own[-1]
        assert (last.payload_bytes, last.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (last.record_type, last.refers_to) == (("revisit", 1) if page == 2 else ("response", None))
        assert page == 2 or b"".join(r.data for r in own) == raw
        assert all(len(r.data or b"") <= 1000 for r in own)
    path = archives.first().archive.removeprefix("file:")
    assert gzip.open(path).read().startswith(b"WARC/1.1\r\n")


def test_repeated_page_ids_with_different_html_give_one_record_a_row(spark):
    one, other = "<p>one</p>" * 20, "<p>other</p>" * 20
    pages = spark.createDataFrame([(1, "u", one), (1, "u", other), (2, "u", one), (2, "u", other)], "page_id long, url string, html string")
    rows = warc.page_chunks(pages).select("page_id", "digest", "refers_to").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(page, hashlib.sha256(html.encode()).hexdigest(), 1 if page == 2 else None) for page in (1, 2) for html in (one, other)], key=str)


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(warc.page_chunks(empty), scratch_path(spark, "warc-none"))).count() == 0
