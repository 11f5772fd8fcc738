"""Archives, page texts, vectors and URL lists on small inputs built here."""

from __future__ import annotations

import datetime
import hashlib

import numpy as np
from pyspark.sql import functions as F

from merchlens.llm.main_text import extract_main_text
from merchlens.llm.nearest import nearest_vectors
from merchlens.llm.url_lists import apply_url_lists
from merchlens.llm.warc import archived_pages, chunked, dechunked, read_warc, write_warc

PAGES = "page_id long, url string, html string"


def test_chunked_framing_round_trip():
    for payload in (b"", b"x", b"\r\n0\r\n\r\n" * 5000):
        assert dechunked(chunked(payload)) == payload
    assert dechunked(chunked(b"abc")[:-9]) is None


def test_archives_give_back_every_payload(spark, scratch):
    long = "WARC/1.1\r\n\r\né" * 9000
    rows = [(1, "http://a/", "x" * 1000), (2, None, "x" * 1000), (3, "http://a/\r\nb", "x" * 999), (4, "u", "x" * 999),
            (5, "u", long), (6, "u", None), (None, "u", "x" * 1000), (7, "u", long + "z"), (7, "u", long + "z")]
    got = archived_pages(spark.createDataFrame(rows, PAGES), f"{scratch}/warc").collect()
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
             *(("revisit", 2) if i in (1, None) else ("response", None))) for i, _, h in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    write_warc(spark.createDataFrame(rows[:0], PAGES), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").count() == 0


def test_main_text_without_furniture_and_templates(spark):
    def page(i):
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><ul><li>Menu {i}</ul></nav>"
                f"<article><h1>Title {i}</h1><p>One &amp; <b>two<br>three\n\n four<p>Story number {i}</p><div>Read our other stories</div>"
                f"<div class='x comments'>Nice {i}</div></article><div id=sidebar>Side {i}</div><footer>&copy; all</footer></body>")
    rows = [(i, f"https://www.a.example/{i}", page(i)) for i in range(30)]
    rows += [(100 + i, "https://copies.example/", page(99)) for i in range(30)] + [(200, None, None), (201, "x", "<p>plain<!-- no -->"), (202, "x", "a < b <p")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[3].text == "Title 3\n\nOne & two three four\n\nStory number 3" and got[3].n_chars == len(got[3].text)
    # One article copied over a host is no template.
    assert got[105].text == "Title 99\n\nOne & two three four\n\nStory number 99\n\nRead our other stories"
    assert (got[200].text, got[201].text, len(got)) == ("", "plain", 63)


def texts_of(spark, pages):
    """The main texts of ``pages`` of one host, in order."""
    rows = [(i, f"https://one.example/{i}", p) for i, p in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_copies_of_an_article_among_changing_adverts_stay(spark):
    pages = [f"<nav>Menu {i}</nav><section><div>One story<p>told twice</div></section><div class=advert>Buy {i}</div>" for i in range(30)]
    assert texts_of(spark, pages) == ["One story\n\ntold twice"] * 30


def test_templates_of_a_section_are_found_on_large_hosts(spark):
    pages = [f"<article><p>Story {i}</p>{'<div>About this section</div>' if i < 6 else ''}</article>" for i in range(300)]
    assert texts_of(spark, pages) == [f"Story {i}" for i in range(300)]


def test_layout_names_around_the_article_are_no_furniture(spark):
    pages = ["<div class='content no-sidebar'><h1>Head</h1><article>Story<div class=related><article>Other</article></div></article></div>",
             "<main class=has-sidebar><div class=has-sidebar><article>Story</article></div></main>",
             "<article>Story</article><div class=comments><article>Nice</article></div>",
             "<main>Story<div class=related><article>New</article></div></main>"]
    assert texts_of(spark, pages) == ["Story"] * 4


def test_recurring_and_named_passages_go_and_quoted_ones_stay(spark):
    pages = [f"<article><h2 class=promo>Offer {i}</h2><p>Story {i}<p class=advert>Buy {i}<p>{'Quoted' if i < 20 else f'Own {i}'}</p>"
             f"<ul><li class=share>Send {i}<li>Point {i}</ul><p>Subscribe to our letter</p></article>" for i in range(80)]
    assert texts_of(spark, pages) == [f"Story {i}\n\n{'Quoted' if i < 20 else f'Own {i}'}\n\nPoint {i}" for i in range(80)]


STORY = [f"The {n} part of a long story that is told in full on every one of these pages, word for word." for n in ("first", "second", "third")]


def test_copied_stories_beside_a_counter_stay(spark):
    parts = "".join(f"<div><p>{part}</p></div>" for part in STORY)
    for story, kept in ((f"<div>{STORY[0]}</div>", STORY[:1]), (f"<div>{parts}</div>", STORY), (f"<article><div>{parts}</div>", STORY)):
        pages = [f"{story}<p>Viewed {i} times</p>" for i in range(60)]
        assert texts_of(spark, pages) == ["\n\n".join([*kept, f"Viewed {i} times"]) for i in range(60)]


def test_recurring_headings_and_tables_of_articles_stay(spark):
    pages = [f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><p>{i} eggs and flour</p><table><tr><td>Free entry</table><p>Enjoy {i}</p>"
             f"<h3>Newsletter</h3><p>Subscribe to our letter</p></article>" for i in range(80)]
    assert texts_of(spark, pages) == [f"Cake {i}\n\nIngredients\n\n{i} eggs and flour\n\nFree entry\n\nEnjoy {i}" for i in range(80)]


def test_closed_drawings_are_empty(spark):
    assert texts_of(spark, ["<p>One<svg width='1'/> two</p><svg><text>no</text></svg><p>three</p>", "", None]) == ["One\n\ntwo\n\nthree", "", ""]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in (np.ones(8) if i % 3 == 0 else rng.normal(size=8))]) for i in range(900)]
    odd = [(2000, None), (2020, []), (2040, [float("nan")] * 8), (2060, [None] * 8), (None, [1.0] * 8), (2080, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()]
    ids, points = np.arange(900), np.floor(64 * np.array([np.float32(v) for _, v in rows]).astype(float))
    want = []
    for q in range(0, 900, 20):
        scores = points @ points[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        want += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(order)]
    assert sorted(got) == want
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_scores_of_very_large_components_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2**28, 2**28, 4)]) for i in range(60)]
    rows += [(60, [1e9, 0.0, 0.0, 0.0]), (61, [3e38] * 4), (62, [-3e38, 0.0, 0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 5).collect()}
    points = [[int(64 * x) for x in v] for _, v in rows]
    most = 2**63 - 1
    for q in (0, 20, 40, 60):
        scores = sorted((-max(-most, min(most, sum(a * b for a, b in zip(points[q], p)))), i) for i, p in enumerate(points) if i != q)
        assert [got[q, r + 1] for r in range(5)] == [(i, -s) for s, i in scores[:5]]


def test_url_lists_apply_as_of_the_fetch_time(spark):
    def day(n):
        return datetime.datetime(2024, 1, n)
    entries = spark.createDataFrame([("bad.example", True, day(5)), ("bad.example", False, day(10)), ("Bad.example", True, day(20)),
                                     ("ok.example/ads", True, day(1)), (None, True, day(1)), ("x.example", None, day(1))],
                                    "pattern string, listed boolean, at timestamp")
    cases = [("http://www.bad.example/x", 4, None), ("http://www.BAD.example:80/x", 5, "bad.example"), ("http://bad.example", 10, None),
             ("//bad.example/#a", 25, "bad.example"), ("https://ok.example/ads/1?q", 2, "ok.example/ads"), ("https://ok.example/adsl", 2, None),
             (None, 2, None), ("mailto:x", 2, None), ("http://notbad.example/", 6, None)]
    captures = spark.createDataFrame([(i, u, day(d), "kept") for i, (u, d, _) in enumerate(cases)], "id int, url string, fetched_at timestamp, row string")
    got = {r.id: r for r in apply_url_lists(captures, entries).collect()}
    assert [got[i].pattern for i in range(len(cases))] == [p for *_, p in cases]
    assert all(got[i].blocked == (p is not None) and got[i].row == "kept" for i, (*_, p) in enumerate(cases))


def test_repeated_blocks_and_trees_are_not_broadcast(spark):
    # Each block is repeated for every tree, which the size of its file does not tell.
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    plan = nearest_vectors(vectors, F.col("vec_id") % 20 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
