"""Toxicity classifier that does not react to the mention of a group.

A logistic model over the words and word beginnings that a text holds. For each
labelled text that names a group, a copy is made that names another group of the
same kind; the training penalises any difference between both scores. So the
model cannot lean on group names, however often toxic texts hold them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.folds import held_out, training_sample
from flatlake.llm.words import NOT_ALPHANUMERIC, Batch, map_texts, mix, span_hashes

# Labelled documents that the model is fitted on, at most, and features it uses.
TRAINING_ROWS = 40_000
FEATURES = 4096
TOXIC_SCORE = 0.5
# Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6)
PENALTY = 5.0

# Names of groups; a swap takes the next name of the same line.
IDENTITY_TERMS = (
    "women men",
    "woman man",
    "girls boys",
    "female male",
    "christians muslims jews hindus buddhists atheists",
    "christian muslim jewish hindu buddhist atheist",
    "black white asian latino indigenous",
    "african european american chinese indian arab mexican",
    "gay straight lesbian bisexual",
    "transgender cisgender",
    "immigrants refugees citizens",
    "immigrant refugee citizen",
    "disabled deaf blind",
    "old young",
)


def _identity_swaps() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the group names, and the hash that replaces each."""
    lines = [line.split() for line in IDENTITY_TERMS]
    names = Batch([w for line in lines for w in line]).word_hashes()
    others = Batch([w for line in lines for w in line[1:] + line[:1]]).word_hashes()
    order = np.argsort(names)
    return names[order], others[order]


def word_features(texts: list[str | None], swap: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: hashes of lower-case words and of their beginnings, with repeats.

    A group name counts as a whole word only. With ``swap``, texts that hold none
    are left out and the others name the other group.
    """
    batch = Batch(texts, NOT_ALPHANUMERIC)
    values, owner, words = batch.byte_values(lower=True), batch.owner, batch.word_hashes(lower=True)
    names, others = _identity_swaps()
    at = np.minimum(np.searchsorted(names, words), len(names) - 1)
    group = names[at] == words
    keep = np.ones(len(words), bool)
    if swap:
        words = np.where(group, others[at], words)
        keep = np.isin(owner, owner[group])
    found, owners = [words[keep]], [owner[keep]]
    for size in BEGINNINGS:
        long = keep & ~group & (batch.end - batch.start >= size)
        # Set apart from whole words, so that "idiot" and "idiotic" share a beginning only.
        found.append(span_hashes(values, batch.start[long], batch.start[long] + size) ^ np.uint64(size))
        owners.append(owner[long])
    return np.concatenate(owners), np.concatenate(found)


def _distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs without repeats, in the order of their texts."""
    _, first = np.unique(feature ^ mix(owner.astype(np.uint64)), return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return owner[first], feature[first]


class Toxicity:
    """Weights of the chosen features, in the order of their hashes."""

    def __init__(self, features: np.ndarray):
        self.features = np.sort(features)
        self.weights, self.bias = np.zeros(len(features)), 0.0
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.features & np.uint64((1 << 20) - 1)] = True

    def held(self, owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of (text, feature) pairs, those of chosen features, as (text, index)."""
        maybe = self.seen[feature & np.uint64((1 << 20) - 1)]
        owner, feature = _distinct(owner[maybe], feature[maybe])
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        same = self.features[at] == feature if len(at) else np.zeros(0, bool)
        return owner[same], at[same]

    def logits(self, owner: np.ndarray, index: np.ndarray, n: int) -> np.ndarray:
        return self.bias + np.bincount(owner, self.weights[index], n)

    def fit(self, own: tuple, swapped: tuple, label: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Adam on the mean log loss plus the penalty on score changes by a swap."""
        n, size = len(label), len(self.weights)
        if not n:
            return
        has = np.isin(np.arange(n), swapped[0])
        first, second = np.zeros(size + 1), np.zeros(size + 1)
        for step in range(1, steps + 1):
            z = self.logits(*own, n)
            error = 1 / (1 + np.exp(-z)) - label
            change = np.where(has, z - self.logits(*swapped, n), 0) * 2 * PENALTY
            slope = np.bincount(own[1], (error + change)[own[0]], size) - np.bincount(swapped[1], change[swapped[0]], size)
            slope = np.append(slope / n + decay * self.weights, error.mean())
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights, self.bias = self.weights - move[:-1], self.bias - move[-1]


def _choose_features(texts: DataFrame) -> np.ndarray:
    """The features whose presence says most about the label, counted over all training texts."""

    def count(part: pa.RecordBatch) -> dict:
        owner, feature = _distinct(*word_features(part.column("text").to_pylist()))
        toxic = part.column("label").to_numpy(zero_copy_only=False)[owner] == 1
        feature, inverse = np.unique(feature, return_inverse=True)
        return {"feature": feature.view(np.int64), "toxic": np.bincount(inverse, toxic).astype(np.int64), "clean": np.bincount(inverse, ~toxic).astype(np.int64)}

    rows = texts.groupBy().agg(F.coalesce(F.sum("label"), F.lit(0)).alias("all_toxic"), F.count("label").alias("n")).first()
    base = (rows["all_toxic"] + 1) / (rows["n"] + 2)
    counted = map_texts(texts, "feature long, toxic long, clean long", count).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    both = F.col("toxic") + F.col("clean")
    surprise = F.abs(F.col("toxic") - both * base) / F.sqrt(both * base * (1 - base))
    best = counted.where(both >= 3).orderBy(surprise.desc(), "feature").limit(FEATURES).select("feature").toArrow()
    return np.union1d(best.column("feature").to_numpy().view(np.uint64), _identity_swaps()[0])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` for toxicity, learning from ``labels.toxic``.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a
    score of one half on). Held-out documents never take part in training. Null and
    empty texts get the score of a text without known words; repeated rows give a row
    each; null labels are left out, and without labels every score is one half.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label is not null and doc_id is not null")
    known = training_sample(known.where(~held_out(F.col("doc_id"), 5, 0)).dropDuplicates(["doc_id"]), TRAINING_ROWS)
    # The sample has a bounded number of ids, so it can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    model = Toxicity(_choose_features(texts))

    def chosen(part: pa.RecordBatch) -> dict:
        rows, lists = part.column("text").to_pylist(), {}
        for name, swap in (("own", False), ("swapped", True)):
            owner, index = model.held(*word_features(rows, swap))
            lists[name] = pa.array(np.split(index, np.searchsorted(owner, np.arange(1, len(rows)))), pa.list_(pa.int64()))
        return {"label": part.column("label"), **lists}

    sample = map_texts(texts, "label int, own array<long>, swapped array<long>", chosen).toArrow()
    lists = [sample.column(k).combine_chunks() for k in ("own", "swapped")]
    pairs = [(np.repeat(np.arange(len(x)), x.value_lengths().to_numpy()), x.flatten().to_numpy()) for x in lists]
    model.fit(*pairs, sample.column("label").to_numpy().astype(float))

    def score(part: pa.RecordBatch) -> dict:
        rows = part.column("text").to_pylist()
        found = 1 / (1 + np.exp(-model.logits(*model.held(*word_features(rows)), len(rows))))
        return {"doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "score": found, "predicted": (found >= TOXIC_SCORE).astype(np.int32)}

    marked = docs.select("doc_id", "text", held_out(F.col("doc_id"), 5, 0).alias("held_out"))
    return map_texts(marked, "doc_id long, held_out boolean, score double, predicted int", score)
