"""Spelling variants against all pairs, over words made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flatlake.llm import spelling

SCHEMA = "text string, word string, n int, root string"
NUMBERS = random.Random(7)


def edited(word: str) -> str:
    at, letter = NUMBERS.randrange(len(word) + 1), NUMBERS.choice("abé")
    return NUMBERS.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for word in n:
        best = min(near[word], key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    rows = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (word, form[word], root, n[word], len(near[word]), n.get(form[word]))
    return rows


@pytest.fixture(scope="module")
def texts():
    stems = ["".join(NUMBERS.choices("abcdé", k=NUMBERS.randint(6, 12))) for _ in range(40)]
    words = []
    for stem in stems:
        near = edited(stem)
        words += [stem] * 200 + [near] * 30 + [edited(near)] * 5 + [edited(stem)] * NUMBERS.randint(1, 9)
    words += ["Straße", "STRAßE", "ÉCOLES", "écoles", "short"] * 6 + ["x" * 7000, "x" * 6999] * 5
    NUMBERS.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + ["", None, "12-34", "one"]


@pytest.mark.parametrize("group, block", [(1024, 32), (4, 3)])
def test_every_pair_one_edit_apart_is_found_once(spark, texts, monkeypatch, group, block):
    monkeypatch.setattr(spelling, "GROUP", group)
    monkeypatch.setattr(spelling, "BLOCK", block)
    docs = spark.createDataFrame([(t, "w", 1, "r") for t in texts], SCHEMA)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    rows = expected(texts)
    assert len(found) == len(rows)
    assert {r[0]: r for r in found} == rows
    assert any(r[1] and r[2] != r[1] for r in found)


def test_no_words(spark):
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    for rows in ([], [(None, None, None, None)]):
        found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA))
        assert found.columns == columns and found.count() == 0
