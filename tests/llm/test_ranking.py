"""Ranked search against scores of all documents, over rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from flatlake.llm import ranking

DOCS = "doc_id long, text string, item_id int, score string, rank string"
QUERIES = "item_id long, text string, doc_id string, doc string"
NUMBERS = random.Random(9)
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def expected(docs: list[tuple], queries: list[tuple], top: int) -> Counter:
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = Counter()
    for item_id, text in set(queries):
        scores = []
        for doc_id, held in counted:
            norm = 75 + 25 * held.total() * n_docs // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (1_000_000_000 * held[t] // (1000 * held[t] + 12 * norm))
                for t, times in terms(text).items()
            )
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:top], 1):
            rows[item_id, rank, None if no_id else doc_id, -score] += 1
    return rows


@pytest.fixture(scope="module")
def tables():
    # Few frequent and many rare words, so that lists have many ties and different lengths.
    words = ["".join(NUMBERS.choices("abcdeéß", k=3)) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]

    def text(n: int) -> str:
        return "".join(w + NUMBERS.choice([" ", ", ", "-", "\n"]) for w in NUMBERS.choices(words, weights, k=n))

    docs = [(i * 7 % 1000, text(NUMBERS.randint(1, 40))) for i in range(600)]
    copies = text(20)
    docs += [(2000 - i, copies) for i in range(60)] + [(None, copies), (3000, ""), (3001, None), (3002, text(20_000)), docs[0]]
    queries = [(i, text(NUMBERS.randint(1, 12))) for i in range(30)]
    queries += [(50, copies.upper()), queries[0], (0, "abc abc"), (51, None), (52, ""), (53, "not there"), (None, words[0])]
    return docs, queries


@pytest.mark.parametrize("postings, per_pass, first_read", [(500_000, 4096, 32), (700, 10, 1)])
def test_same_ranks_as_scoring_all_documents(spark, tables, monkeypatch, postings, per_pass, first_read):
    monkeypatch.setattr(ranking, "QUERIES", per_pass)
    # Tasks take these from the search function's module, which travels with them.
    monkeypatch.setattr(ranking, "POSTINGS", postings)
    monkeypatch.setattr(ranking, "FIRST_READ", first_read)
    docs, queries = tables
    found = ranking.best_documents(
        spark.createDataFrame([(*d, 1, "s", "r") for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*q, "d", "d") for q in queries], QUERIES))
    assert Counter(map(tuple, found.collect())) == expected(docs, [q for q in queries if q[1] is not None], 20)


def test_reading_stops_early(tables):
    """A rare term decides the ranks, so most of a frequent term's list stays unread."""
    import numpy as np

    n = 10_000
    term = np.concatenate([np.zeros(n, np.int64), np.ones(50, np.int64)])
    doc = np.concatenate([np.arange(n), np.arange(50)])
    impact = np.concatenate([np.arange(n, 0, -1), np.full(50, 100)])
    index = ranking.Index(term, doc, impact, 2, n)
    met, scores = index.best(np.array([0, 1]), np.array([1, 1000]), 20, 0)
    assert len(met) < 200
    assert set(range(20)) <= set(met[np.argsort(-scores)[:20]])


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([], DOCS)
    queries = spark.createDataFrame([], QUERIES)
    some = spark.createDataFrame([(1, "abc", "d", "d")], QUERIES)
    assert ranking.best_documents(docs, some).count() == 0
    assert ranking.best_documents(spark.createDataFrame([(1, "abc", 1, "s", "r")], DOCS), queries).count() == 0
    assert ranking.best_documents(docs, queries).columns == ["item_id", "rank", "doc_id", "score"]
