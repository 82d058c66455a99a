"""Benchmark decontamination that also finds re-parameterised questions.

Numbers, names and units become typed placeholders, so a question with other values
has the same template. Template windows of documents are joined with those of the
benchmark by hash. Then the slots must agree: a value of the question must stand for
the same value wherever it occurs.

Names are words with a capital. Texts without capitals have templates too, in which a
list of first names takes the place of that rule. Questions too short for a template,
and copies with a single changed value, are found word for word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.llm.bits import key_filter, may_hold
from flatlake.llm.words import NOT_ALPHANUMERIC, PIECE_BYTES, Batch, map_texts, span_hashes

WINDOW = 8
# Windows in a row that prove a copy (13 words), unless the whole item has fewer.
PROOF = 6
# Ordinary words that a window needs to count.
LEAST_WORDS = 4
# So many equal words in a row prove a copy too, or all words of a shorter item.
EQUAL_WORDS = 13
# An item of fewer words is found only in a text that holds nothing else.
LEAST_ITEM = 5
FILTER_BITS = 24

UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds
ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros percent degrees""".split()

NAMES = """james john robert michael william david richard joseph thomas charles daniel matthew anthony mark paul
steven andrew joshua kevin brian george edward ronald timothy jason jeffrey ryan jacob nicholas eric jonathan
stephen larry justin scott brandon benjamin samuel gregory frank alexander raymond patrick jack dennis jerry tyler
aaron adam henry peter tom tim ben sam max leo mary patricia jennifer linda elizabeth barbara susan jessica sarah
karen lisa nancy betty sandra margaret ashley kimberly emily donna michelle carol amanda melissa deborah stephanie
rebecca laura sharon cynthia kathleen amy angela anna emma nicole helen samantha katherine christine rachel carolyn
janet maria heather diane julie joyce victoria kelly christina joan evelyn olivia sophia alice kate jane lucy mia""".split()


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(Batch(words).word_hashes())


class Template:
    """The words of lower-case texts, with a placeholder's hash for each number, name and unit.

    Numbers next to each other, such as the parts of ``1,250.5``, are one number.
    Names are the words that had a capital; if that is not given, those of ``NAMES``.
    """

    def __init__(self, batch: Batch, capitals: np.ndarray | None = None):
        hashes, owner = batch.word_hashes(), batch.owner
        digits = np.concatenate([[0], np.cumsum((batch.bytes >= 48) & (batch.bytes <= 57))])
        number = digits[batch.end] > digits[batch.start]
        keep = ~(number & np.concatenate([[False], number[:-1] & (owner[1:] == owner[:-1])])) if len(number) else number
        last = (np.append(np.flatnonzero(keep)[1:], len(keep)) - 1)[: keep.sum()]
        self.bytes, self.start, self.end = batch.bytes, batch.start[keep], batch.end[last]
        self.owner = owner[keep]
        self.first = np.searchsorted(self.owner, np.arange(len(batch) + 1))
        # The place of each word of the text among the words of the template.
        self.place = np.cumsum(keep) - 1
        self.hashes, number = hashes[keep], number[keep]
        name = np.isin(self.hashes, _hashes(NAMES)) if capitals is None else capitals[keep]
        kind = np.where(number, 1, np.where(np.isin(self.hashes, _hashes(UNITS)), 2, np.where(name, 3, 0)))
        self.slot = kind > 0
        self.hashes = np.where(self.slot, kind.astype(np.uint64), self.hashes)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the windows with enough ordinary words."""
        plain = np.concatenate([[0], np.cumsum(~self.slot)])
        at = np.arange(max(len(self.slot) - WINDOW + 1, 0))
        at = at[(self.first[self.owner[at] + 1] >= at + WINDOW) & (plain[at + WINDOW] - plain[at] >= LEAST_WORDS)]
        return at, span_hashes(self.hashes, at, at + WINDOW)

    def values(self, at: np.ndarray) -> list[list[str]]:
        """The values in the slots of the given windows."""
        filled = [[k for k in range(a, a + WINDOW) if self.slot[k]] for a in at]
        return [[bytes(self.bytes[self.start[k] : self.end[k]]).decode(errors="replace") for k in ks] for ks in filled]


def _capitals(texts: list[str], lower: Batch) -> np.ndarray:
    """Which words begin with a letter that ``lower``, the same texts in lower case, has changed."""
    batch = Batch(texts, NOT_ALPHANUMERIC)
    byte, small = batch.bytes[batch.start], lower.bytes[lower.start]
    # The letters outside ASCII differ in their second byte.
    return (byte != small) | ((byte >= 0xC0) & (batch.bytes[batch.start + 1] != lower.bytes[lower.start + 1]))


def _runs(batch: Batch, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First words, lengths and hashes of all runs of words, one of the given lengths after the other.

    Runs shorter than ``LEAST_ITEM`` are whole texts.
    """
    words, counts = batch.word_hashes(), batch.counts
    for n in lengths:
        at = batch.window_starts(n) if n >= LEAST_ITEM else batch.first[:-1][counts == n]
        yield at, np.full(len(at), n), span_hashes(words, at, at + n)


ROW = "id long, key long, run int, start long, slots array<string>"


def _rows(texts: DataFrame, lengths: list[int] | None = None, held=None) -> DataFrame:
    """Hashed parts of ``texts`` (``id``, ``text``) and the places in their templates where they start.

    Parts are template windows, with the values in their ``slots``, and runs of equal
    words, ``run`` words long. Without ``lengths``, these are runs of ``EQUAL_WORDS``,
    or all words of a shorter text. With a filter, only the parts that it may hold are
    returned.
    """

    def cut(part: pa.RecordBatch) -> dict:
        texts = [t or "" for t in part.column("text").to_pylist()]
        batch = Batch([t.lower() for t in texts], NOT_ALPHANUMERIC)
        found = []

        def add(template, owner, key, run, start, at=None):
            some = np.ones(len(key), bool) if held is None else may_hold(held.value, key)
            slots = [[]] * int(some.sum()) if at is None else template.values(at[some])
            start = (start - template.first[owner])[some]
            found.append((owner[some], key[some].view(np.int64), run[some], start, slots))

        for capitals in (_capitals(texts, batch), None):
            template = Template(batch, capitals)
            at, key = template.windows()
            add(template, template.owner[at], key, np.zeros(len(at), np.int64), at, at)
        for at, run, key in _runs(batch, lengths or list(range(1, EQUAL_WORDS + 1))):
            if lengths is None:
                own = run == np.minimum(batch.counts, EQUAL_WORDS)[batch.owner[at]]
                at, run, key = at[own], run[own], key[own]
            add(template, batch.owner[at], key, run, template.place[at])
        owner, key, run, start = (np.concatenate(column) for column in list(zip(*found))[:4])
        slots = pa.array([values for *_, some in found for values in some], pa.list_(pa.string()))
        return {"id": part.column("id").take(pa.array(owner)), "key": key, "run": pa.array(run, pa.int32()), "start": start, "slots": slots}

    return map_texts(texts, ROW, cut, PIECE_BYTES)


def _agreeing(windows: list) -> tuple[int, bool]:
    """Number of windows that agree on what each value of the item stands for, and whether it is always itself.

    A value stands for what takes its place most often.
    """
    pairs = [(w["start"], list(zip(w["item"], w["doc"]))) for w in windows]
    votes = Counter(pair for _, found in pairs for pair in found)
    stands = dict(sorted(votes, key=lambda pair: (votes[pair], pair)))
    agree = [(start, found) for start, found in pairs if all(stands[item] == doc for item, doc in found)]
    return len({start for start, _ in agree}), all(item == doc for _, found in agree for item, doc in found)


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or at least 13 words of one, word for word or with other values.

    Returns ``doc_id``, ``item_id``, ``first_word`` (where in the document the item
    would begin, with numbers as one word), ``n_windows`` (template windows of eight
    words that match and agree on the values) and ``same_values`` (whether these hold
    the item's own values). Case and punctuation do not count. Items of fewer than
    eight words are found word for word only, and those of fewer than five only in
    texts without other words. Null texts, texts without words and empty tables match
    nothing. Documents with the same id, or a null one, count as one document.
    """
    items = _rows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"))
    items = items.withColumnsRenamed({"id": "item_id", "start": "item_start", "slots": "item_slots"})
    # At most EQUAL_WORDS different lengths.
    lengths = [row["run"] for row in items.where("run > 0").select("run").distinct().collect()]
    found = _rows(docs.select(F.col("doc_id").alias("id"), "text"), lengths or [EQUAL_WORDS], key_filter(items, FILTER_BITS))
    needed = items.where("run = 0").groupBy(F.col("item_id").alias("item")).agg(F.least(F.countDistinct("item_start"), F.lit(PROOF)).alias("needed"))
    window = F.when(F.col("run") == 0, F.struct(F.col("item_start").alias("start"), F.col("item_slots").alias("item"), F.col("slots").alias("doc")))
    agreeing = F.udf(_agreeing, "n_windows long, same_values boolean", useArrow=True)
    matches = (
        found.join(items, ["key", "run"])
        .groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("start") - F.col("item_start")).alias("first_word"))
        .agg(F.max("run").alias("run"), F.collect_set(window).alias("windows"))
        .select("doc_id", "item_id", "first_word", "run", agreeing("windows").alias("found"))
        .join(needed, F.col("item_id").eqNullSafe(F.col("item")), "left")
    )
    return matches.where("run > 0 OR found.n_windows >= needed").select("doc_id", "item_id", "first_word", "found.*")
