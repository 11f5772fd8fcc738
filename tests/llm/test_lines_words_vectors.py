"""Shared lines, spelling variants and whitening against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from merchlens.llm.repeated_lines import drop_shared_lines
from merchlens.llm.spelling import near_words, spelling_variants
from merchlens.llm.whitening import cross_products, whiten

SHARED = "All rights reserved."
DOCS = "doc_id long, text string, n_lines string, `a.b` int"


def lines_kept(spark, rows, **options):
    docs = spark.createDataFrame([(i, text, "mine", 1) for i, text in rows], DOCS)
    found = drop_shared_lines(docs, **options)
    assert found.columns == ["doc_id", "a.b", "text", "n_lines", "n_dropped"]
    return sorted((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect())


def test_shared_lines_stay_in_the_first_document_only(spark):
    found = lines_kept(spark, [(3, f"one\n{SHARED}\ntwo\n\n\t{SHARED.upper()} "), (2, f"{SHARED}\n{SHARED}\nthree\n"), (5, SHARED), (7, None), (8, "")])
    assert found == [(2, f"{SHARED}\n{SHARED}\nthree\n", 4, 0), (3, "one\ntwo\n", 5, 2), (5, "", 1, 1), (7, "", 1, 0), (8, "", 1, 0)]


def test_lines_repeated_in_one_document_or_short_ones_stay(spark):
    rows = [(1, "short\nonly here, but twice\nonly here, but twice"), (1, "short\nonly here, but twice\nonly here, but twice"), (2, "short\nÉTÉ À LA MER"), (3, "été à la mer")]
    assert [f[3] for f in lines_kept(spark, rows)] == [0, 0, 0, 0]


def test_rows_without_an_id_are_one_document_that_never_comes_first(spark):
    assert lines_kept(spark, [(None, SHARED), (None, SHARED), (9, SHARED)]) == [(0, "", 1, 1), (0, "", 1, 1), (9, SHARED, 1, 0)]
    assert [f[3] for f in lines_kept(spark, [(None, SHARED), (None, SHARED)])] == [0, 0]


def test_line_threshold_counts_documents_and_long_texts_keep_their_order(spark):
    long = "\n".join(f"line number {i}\n{SHARED}" for i in range(20_000))
    found = lines_kept(spark, [(1, SHARED), (2, long), (3, SHARED)], least_docs=3)
    assert found[1] == (2, "\n".join(f"line number {i}" for i in range(20_000)), 40_000, 20_000)
    assert lines_kept(spark, [(1, SHARED), (2, long)], least_docs=3)[1][3] == 0


def test_no_documents(spark):
    assert lines_kept(spark, []) == []
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def edits(word: str) -> set[str]:
    letters = "abcdéÿ"
    return ({word[:i] + word[i + 1:] for i in range(len(word))} | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
            | {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}) - {word}


@pytest.mark.parametrize("parts", [3, 6])
def test_every_two_words_one_edit_apart_are_found(spark, parts):
    pick = random.Random(4)
    words = {"".join(pick.choices("abcdéÿ", k=pick.randint(3, 6))) for _ in range(600)}
    found = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), parts)
    pairs = [(r["word"], r["near"]) for r in found.collect()]
    assert len(set(pairs)) == len(pairs)
    assert set(pairs) == {(w, e) for w in words for e in edits(w) & words}


def test_rare_spellings_follow_their_forms_to_the_root(spark):
    counts = {"received": 400, "recieved": 30, "receivd": 30, "receivdx": 2, "Receiver": 35, "straße": 9, "unique": 2}
    docs = [(f"{w} " * n,) for w, n in counts.items()] + [(None,), ("",), ("hapaxes",)]
    found = {r["word"]: r for r in spelling_variants(spark.createDataFrame(docs, "text string"), least_chars=6).collect()}
    assert {w: r["n"] for w, r in found.items()} == {w.lower(): n for w, n in counts.items()}
    assert (found["receivd"]["form"], found["receivd"]["form_n"]) == ("received", 400)
    assert (found["receivdx"]["form"], found["receivdx"]["root"]) == ("receivd", "received")
    assert (found["recieved"]["form"], found["recieved"]["root"], found["recieved"]["n_near"]) == (None, "recieved", 0)
    assert (found["receiver"]["root"], found["receiver"]["n_near"]) == ("received", 1)


@pytest.mark.parametrize("top", [1, 5000, 2**40])
def test_cross_products_are_exact(top):
    values = np.random.default_rng(1).integers(-top, top, (130, 7))
    values[:, 3] = top  # a constant dimension has no bit planes
    exact = values.astype(object)
    assert (cross_products(values) == exact.T @ exact).all()


def test_whitened_components_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(4), 3).toPandas()
    assert Counter(found["component"]) == {1: 300, 2: 300, 3: 300} and set(found["vec_id"]) == set(range(300))
    assert set(found["n"]) == {300} and found["identity_error"].max() < 1e-9
    grid = np.floor(vectors * 1024).astype(int) + 100_000
    off = (300 * grid - grid.sum(axis=0)).astype(object)
    assert found.groupby("vec_id")["deviation"].first().map(int).tolist() == (off**2).sum(axis=1).tolist()
    variances = np.linalg.eigvalsh(np.cov(grid.T, bias=True))[::-1]
    assert np.allclose(found.groupby("component")["explained"].first(), variances[:3] / variances.sum())


def test_vectors_without_variance(spark):
    found = whiten(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<float>")).collect()
    assert len(found) == 4
    assert all(r["whitened"] is None and r["explained"] is None and r["identity_error"] is None and r["deviation"] == 0 for r in found)
