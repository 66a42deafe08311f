"""Vector search and revisit resolution against brute force. All captures here are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import revisits, vector_search


def test_tree_equals_brute_force_with_ties():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (3000, 6))
    vectors[::3] = vectors[0]  # a third of all rows are equal
    ids = rng.permutation(3000)
    tree = vector_search.Tree(ids, vectors)
    for row in range(0, 3000, 97):
        scores = vectors @ vectors[row]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[row]][:5]
        assert tree.search(int(ids[row]), vectors[row], 5) == [(int(scores[i]), int(ids[i])) for i in order]


def test_top_products_skips_bad_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [2.0]), (7, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = frame.select("vec_id", vector_search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    got = vector_search.top_products(vectors, vectors.where("vec_id in (0, 2)"), 5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 6, 256 * 512), (0, 2, 1, 256 * 128 - 128), (0, 3, 7, 0)]
    assert vector_search.top_products(vectors.limit(0), vectors, 5).count() == 0


def test_canonical_url(spark):
    urls = ["http://WWW.Example.org:80/a/?b=2&a=1&utm_source=x#top", "https://example.org/a?a=1&b=2", "//user@example.org/a?a=1&b=2", None]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in frame.select(revisits.canonical_url(F.col("url"))).collect()] == ["example.org/a?a=1&b=2"] * 3 + [None]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = []
    for i in range(120):  # one address holds most captures
        url = "http://a.example.org/x" if i % 4 else f"https://b.example.org/{i % 3}?utm_source={i}"
        full = i % 5 == 0
        tag = f"t{i // 20}"
        headers = {"etag": tag, "date": str(i), "content-type": "text/html" if full else "none"}
        rows.append((i, url, 1000 + i // 2, 200 if full else 304, headers, None, f"body {i}" if full else None, "extra"))
    rows += [(500, None, 1, 304, None, None, None, None), (501, "http://c.example.org", None, 200, None, None, "c", None), (7, *rows[7][1:])]
    schema = "record_id long, url string, at long, status int, headers map<string,string>, digest string, body string, canonical_url string"
    frame = spark.createDataFrame(rows, schema).withColumn("captured_at", F.timestamp_seconds("at"))
    for piece in (1_000_000, 10):
        got = revisits.resolve_revisits(frame, rows_per_piece=piece).collect()
        assert len(got) == len(rows)
        for r in got:
            row = next(x for x in rows if x[0] == r.record_id)
            if row[3] == 200:
                assert r.outcome == "full" and r.body == row[6]
                continue
            earlier = [x for x in rows[:120] if r.canonical_url and x[3] == 200 and x[2] <= row[2] and revisit_key(x[1]) == revisit_key(row[1])]
            source = max(earlier, key=lambda x: (x[2], x[0]), default=None)
            if source is None:
                assert r.outcome == "missing" and r.body is None
            elif source[4]["etag"] != row[4]["etag"]:
                assert r.outcome == "changed" and r.source_id is None
            else:
                assert (r.outcome, r.source_id, r.body, r.status) == ("resolved", source[0], source[6], 200)
                assert r.headers == {"etag": row[4]["etag"], "date": row[4]["date"], "content-type": "text/html"}
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


def test_revisits_take_no_error_page_and_no_other_page(spark):
    """Made-up captures: a page, an error, a part of it and a redirect before the revisit; and two pages told apart by ``ref``."""
    rows = [(1, "a.org/x", 1, 200, "page"), (2, "a.org/x", 2, 503, "error"), (3, "a.org/x", 3, 206, "pa"), (4, "a.org/x", 4, 302, ""),
            (5, "a.org/x", 5, None, "?"), (6, "a.org/x", 6, 304, None), (7, "a.org/y", 1, 404, "none"), (8, "a.org/y", 2, 304, None),
            (9, "a.org/f?ref=dev", 1, 200, "dev"), (10, "a.org/f?ref=main", 2, 200, "main"), (11, "a.org/f?ref=dev", 3, 304, None)]
    schema = "record_id long, url string, at long, status int, body string"
    frame = spark.createDataFrame(rows, schema).withColumns({
        "captured_at": F.timestamp_seconds("at"), "digest": F.lit(None).cast("string"), "headers": F.lit(None).cast("map<string,string>"),
    })
    got = {r.record_id: (r.outcome, r.source_id, r.body) for r in revisits.resolve_revisits(frame).collect()}
    assert got == {
        **{i: ("full", None, body) for i, _, _, status, body in rows if status != 304},
        6: ("resolved", 1, "page"), 8: ("missing", None, None), 11: ("resolved", 9, "dev"),
    }


def revisit_key(url):
    return url.split("//")[1].split("?")[0]
