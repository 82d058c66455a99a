"""Corpus operators against brute-force versions, over rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatlake.llm import decontamination, lines, near_duplicates, repetition, sampling, substrings
from flatlake.llm.language_model import score_texts
from flatlake.llm.words import Batch

SCHEMA = "doc_id long, text string, lang string, source string, doc string, starts int, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NUMBERS = random.Random(4)
VOCABULARY = ["".join(NUMBERS.choices("abcdeé", k=NUMBERS.randint(1, 6))) for _ in range(400)]


def prose(n: int) -> str:
    return "".join(w + NUMBERS.choice("     \n") for w in NUMBERS.choices(VOCABULARY, k=n))


def made_up_texts() -> list[tuple]:
    """Prose with a shared passage, copies and near copies, a long text, and odd rows."""
    shared, near = prose(80), prose(120)
    texts = [prose(60) + shared + prose(30) for _ in range(5)] + [near.replace("a", "b", k) for k in range(4)]
    texts += [prose(200)] * 3 + ["one two", "one two", "", None, " \n\t", "x", "wort " * 90, prose(30_000)]
    rows = [(i, t) for i, t in enumerate(texts)]
    # A repeated row, and rows without an id.
    rows += [rows[0], (None, shared), (None, None)]
    return [(i, t, None, f"s{n % 3}" if n % 4 else None, "d", 1, "s") for n, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition_counts(docs, rows, empty):
    found = Counter(tuple(r)[:6] for r in repetition.repetition_rules(docs).collect())
    expected = Counter()
    for row in rows:
        text = row[1] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[(row[0], len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(repeated))] += 1
    assert found == expected
    assert repetition.repetition_rules(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    last = 1 << 63
    first: dict[tuple, int] = {}
    texts = [(row[0] if row[0] is not None else last, WORD.findall(row[1] or "")) for row in rows]
    for doc, words in texts:
        for k in range(len(words) - 49):
            run = tuple(words[k : k + 50])
            first[run] = min(first.get(run, last), doc)
    expected = Counter()
    for (doc, words), row in zip(texts, rows):
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < doc for j in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[(row[0], len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    assert Counter(tuple(r)[:4] for r in substrings.remove_repeated_passages(docs).collect()) == expected
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_repeated_lines(spark, docs, empty):
    body = "\n".join(f"line {k} of the notice" for k in range(4))
    made = [(1, f"top\n{body}\nend"), (2, f"other\n{body}\n\nlast"), (3, "line 0 of the notice\nalone"), (4, None), (5, "")]
    kept = {r["doc_id"]: (r["text"], r["n_removed"]) for r in lines.remove_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert kept == {1: (made[0][1], 0), 2: ("other\n\nlast", 4), 3: (made[2][1], 0), 4: (None, 0), 5: ("", 0)}
    cleaned = lines.remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_removed"] and cleaned.count() == docs.count()
    assert lines.remove_repeated_lines(empty).count() == 0


def test_repeated_passages_on_few_lines(spark):
    """Made-up notices of 60 words on one line and on two; a heading and half a notice stay."""
    one, half, rest = (" ".join(f"{x}{k}" for k in range(n)) for x, n in (("a", 60), ("b", 30), ("c", 30)))
    made = [(1, f"Heading\nx\n{one}\ny\n{half}\n{rest}"), (2, f"Heading\nfirst\n{one}\nlast"), (3, f"z\n\n{half}\n{rest}\nend"), (4, f"{half}\nother\n{rest}"), (5, one)]
    found = lines.remove_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in found} == {1: (made[0][1], 0), 2: ("Heading\nfirst\nlast", 1), 3: ("z\n\nend", 2), 4: (made[3][1], 0), 5: ("", 1)}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups(docs, rows, empty, size):
    sets = {}
    for row in rows:
        words = WORD.findall((row[1] or "").lower())
        sets[row[0]] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(docs, size).where("doc_id is not null").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_family_of_edited_copies(spark):
    """Made-up copies of one text, most of them too far from each other to be linked."""
    rng = random.Random(5)
    text = [f"w{k}" for k in range(304)]
    made = []
    for i in range(1500):
        words = list(text)
        for k in rng.sample(range(304), rng.randint(4, 9)):
            words[k] = f"e{i}x{k}"
        made.append((i, " ".join(words)))
    ids: dict[tuple, int] = {}
    held = np.zeros((len(made), 300), np.float32)
    sizes = np.zeros(len(made))
    for i, (_, t) in enumerate(made):
        words = t.split()
        grams = {tuple(words[k : k + 5]) for k in range(300)}
        sizes[i] = len(grams)
        # Shingles with an edit are in one text only.
        for gram in grams:
            if all(w[0] == "w" for w in gram):
                held[i, ids.setdefault(gram, len(ids))] = 1
    common = held @ held.T
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    root = np.arange(len(made))
    while (lower := np.where(linked | np.eye(len(made), dtype=bool), root, len(made)).min(1)).tolist() != root.tolist():
        root = lower
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root.tolist()))


def test_connected_texts_are_not_compared_again(spark):
    signature = bytes(range(256))
    made = [(i, i % 2, signature) for i in range(40)]
    nodes = spark.createDataFrame(made, "node long, root long, signature binary")

    def pairs(nodes):
        return near_duplicates._neighbours(nodes, near_duplicates.TREES, near_duplicates.STEPS)

    assert pairs(nodes.where("root = 0")).count() == 0
    found = pairs(nodes).collect()
    assert found and all((row["a"] + row["b"]) % 2 for row in found)


def test_runs_of_many_lengths_take_little_memory():
    batch = Batch(["word " * 50_000])
    tracemalloc.start()
    try:
        n = sum(len(at) for at, _, _ in decontamination._runs(batch, list(range(5, 14))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == sum(50_000 - size + 1 for size in range(5, 14))
    # Less than the places, lengths and hashes of all runs together.
    assert peak < 3 * 8 * n


def test_benchmark_copies(spark, empty):
    question = "Tom has 12 apples and gives 5 of them to Mary before walking 3 miles back to the old farm"
    other = question.replace("Tom", "Anna").replace("12", "40").replace("5", "7").replace("3 miles", "9 km")
    equal = question.replace("5", "12")  # two values of the question become the same one
    made = [(1, f"so: {question}. yes"), (2, f"well, {other}"), (3, equal), (4, "a clean text of words that nobody ever asked about on any farm"), (5, None), (6, "")]
    docs = spark.createDataFrame([(*row, "x", "y", 1) for row in [*made, made[0]]], "doc_id long, text string, item_id string, key string, run int")
    items = spark.createDataFrame([(7, question), (8, None), (9, "short one")], "item_id long, text string")
    found = decontamination.find_benchmark_copies(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in found} == {(1, 7, True), (2, 7, False), (3, 7, False)}
    assert decontamination.find_benchmark_copies(empty, items).count() == 0
    assert decontamination.find_benchmark_copies(docs, items.limit(0)).count() == 0


def test_benchmark_copies_word_for_word(spark):
    """Made-up questions: short ones, one with a changed number, and one with names that no list holds."""
    short, sums = "Who painted the old bridge", "12 + 5 * 3 - 4 / 2 + 1 - 7 + 9 * 6 + 8 + 3"
    long = "In spring a shop sells 20 red pens a day and in autumn it sells 20 blue ones so how many pens does it sell over both seasons if each has 90 days"
    named = "Near the lake Zoltan counts the wild geese at dawn. Then Oyelaran counts them again at dusk"
    items = [(1, short), (2, sums), (3, long), (4, named), (5, "Why")]
    made = [
        (10, f"quiz: {short.upper()}? next"),
        (20, f"solve {sums} now"),
        (30, long.replace("sells 20 blue", "sells 31 blue")),
        (40, named.replace("Zoltan", "Ingrith").replace("Oyelaran", "Wenzeslaus")),
        (50, "why?"),
        (60, "why not paint the old bridge, who painted the new one"),
        (70, sums.replace("5", "6").replace("9", "1")),
        (80, named.replace("geese at dawn. Then", "geese at noon. Now").replace("wild", "tame")),
    ]
    tables = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((made, "doc_id"), (items, "item_id")))
    found = decontamination.find_benchmark_copies(*tables).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(10, 1), (20, 2), (30, 3), (40, 4), (50, 5)}


def test_source_mix(docs, rows, empty):
    drawn = sampling.draw_counts(docs)
    found = drawn.collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, sampling.draw_counts(docs.repartition(5)).collect()))
    assert all(r["taken"] <= 2 * r["size"] and r["target"] <= 2 * r["source_size"] for r in found)
    largest = max(r["size"] for r in found)
    for r in drawn.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= largest / 2 + 1
    assert sampling.draw_counts(empty).count() == 0


def test_language_model_adds_up(spark, empty):
    """All texts of up to six words have nearly all of the probability; words that training has not seen are one event."""
    texts = [" ".join(NUMBERS.choices("ab", weights=[3, 1], k=1 + k % 2)) for k in range(90)]
    held = (k for k in range(1000, 20_000) if zlib.crc32(str(k).encode()) % 7 == 2)
    learned = (k for k in range(1000) if zlib.crc32(str(k).encode()) % 7 != 2)
    asked = [" ".join(words) for n in range(7) for words in itertools.product(("a", "b", "unseen"), repeat=n)]
    found = score_texts(spark.createDataFrame([*zip(learned, texts), *zip(held, asked)], "doc_id long, text string")).where("held_out").collect()
    assert len(found) == len(asked)
    assert 0.97 < sum(10 ** r["score"] for r in found) < 1 + 1e-9
    assert score_texts(empty).count() == 0


def test_language_model_base(docs, rows):
    tokens = [[*WORD.findall((row[1] or "").lower()), None] for row in rows]
    learned = [row[0] is None or zlib.crc32(str(row[0]).encode()) % 7 != 2 for row in rows]
    counts = Counter(t for own, known in zip(tokens, learned) if known for t in own)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((len(own), sum(counts[t] > 0 for t in own), total, round(sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in own), 4)) for own in tokens)
    found = sorted((r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in score_texts(docs).collect())
    assert np.allclose(found, expected)


def test_no_task_runs_two_python_functions_at_a_time(spark):
    docs = spark.createDataFrame(made_up_texts(), SCHEMA)
    for cleaned in (lines.remove_repeated_lines(docs), substrings.remove_repeated_passages(docs)):
        above = []  # depth of each Python step that has no shuffle below it yet
        for line in cleaned._jdf.queryExecution().executedPlan().toString().splitlines():
            depth = len(line) - len(line.lstrip(" :+-*"))
            above = [d for d in above if d < depth]
            if "Exchange" in line:
                above = []
            elif "MapInArrow" in line:
                assert not above, line
                above.append(depth)
