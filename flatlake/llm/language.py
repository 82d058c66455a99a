"""Language identification, word by word, for texts that switch between languages.

A linear-chain conditional random field labels every word: affixes, character
n-grams and the word itself speak for a language, and learned transitions say how
often writers switch. The forward-backward algorithm gives each word the
probability of each language; a text has the language with the most word mass.

Chains are cut every 32 words: what lies further away says next to nothing about
a word, and chains of one length run side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.folds import held_out, sample_of_each
from flatlake.llm.words import BYTE_VALUES, NOT_ALPHANUMERIC, PIECE_BYTES, Batch, map_texts, mix, span_hashes

# Training takes excerpts of this many characters from at most this many documents of each language.
TRAINING_ROWS = 750
EXCERPT = 800
# Word probabilities that training holds at a time.
PART = 1 << 21
CHAIN = 32
SLOTS = 1 << 17
UNKNOWN = "und"


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def word_features(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words, word after word, and where each word's begin.

    Features are the 3-byte n-grams with the borders of the word, the first and last
    four bytes, and the word.
    """
    values = np.where(NOT_ALPHANUMERIC[batch.bytes], BYTE_VALUES[32], batch.byte_values(lower=True))
    before = np.concatenate([np.full(2, BYTE_VALUES[32]), values])
    grams = _slot(mix(before[:-2] * np.uint64(3) + before[1:-1] * np.uint64(5) + before[2:] * np.uint64(7)))
    size = batch.end - batch.start + 1  # with the separator after the word
    first = np.concatenate([[0], np.cumsum(size + 3)])
    out = np.empty(first[-1], np.int64)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(first[:-1], size) + within] = grams[np.repeat(batch.start, size) + within]
    four = np.minimum(batch.start + 4, batch.end), np.maximum(batch.end - 4, batch.start)
    bounds = ((batch.start, four[0], 1), (four[1], batch.end, 2), (batch.start, batch.end, 3))
    for back, (start, end, salt) in enumerate(bounds, 1):
        out[first[1:] - back] = _slot(mix(span_hashes(values, start, end) + np.uint64(salt)))
    return out, first[:-1]


def chains(batch: Batch) -> np.ndarray:
    """Words of each chain, a row for each; -1 fills up the last chain of a text."""
    per_text = -(-batch.counts // CHAIN)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = (np.repeat(batch.first[:-1], per_text) + number * CHAIN)[:, None] + np.arange(CHAIN)
    return np.where(at < np.repeat(batch.first[1:], per_text)[:, None], at, -1)


def joined(at: np.ndarray) -> np.ndarray:
    """The chains ``at`` after half of them, in pairs drawn at random, have swapped their second halves."""
    half, at = CHAIN // 2, at.copy()
    long = np.flatnonzero(at[:, half - 1] >= 0)
    one, other = np.random.default_rng(5).permutation(long)[: len(long) // 4 * 2].reshape(2, -1)
    at[one, half:], at[other, half:] = at[other, half:], at[one, half:]
    return at


def forward_backward(emission: np.ndarray, switch: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word of each chain, and expected numbers of switches.

    ``emission`` is (chains, words, labels) in logarithms, ``switch`` (labels, labels).
    """
    n, length, labels = emission.shape
    e = np.exp(emission - emission.max(2, keepdims=True))
    step = np.exp(switch)
    ahead, behind = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * e[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (behind[:, t + 1] * e[:, t + 1]) @ step.T
        now = np.where(filled[:, t + 1, None], now, 1)
        behind[:, t] = now / now.sum(1, keepdims=True)
    found = ahead * behind
    found /= found.sum(2, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(1, length):
        right = behind[:, t] * e[:, t]
        weight = np.einsum("ni,ij,nj->n", ahead[:, t - 1], step, right)
        scale = np.where(filled[:, t], 1 / weight, 0)
        pairs += step * ((ahead[:, t - 1] * scale[:, None]).T @ right)
    return found, pairs


class LanguageModel:
    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((SLOTS, len(labels)), np.float32)
        self.switch = 4 * np.eye(len(labels))

    def emissions(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.stack([np.add.reduceat(w[slots], first) for w in np.ascontiguousarray(self.weights.T)], 1) if len(first) else np.zeros((0, len(self.labels)))

    def label_words(self, batch: Batch) -> np.ndarray:
        """Probability of each language for each word."""
        at = chains(batch)
        words = self.emissions(*word_features(batch))
        if not len(at):
            return words
        found, _ = forward_backward(np.where((at >= 0)[:, :, None], words[at], 0), self.switch, at >= 0)
        return found[at >= 0]

    def fit(self, texts: list[str], label: np.ndarray, steps: int = 40, rate: float = 0.15, decay: float = 1e-3) -> None:
        """Raise the likelihood of the labels by gradient steps scaled per weight (Adagrad)."""
        gold, same, n, parts = np.eye(len(self.labels)), np.zeros_like(self.switch), 0, []
        several = max(PART // (EXCERPT * len(self.labels)), 1)
        for k in range(0, len(texts), several):
            batch = Batch(texts[k : k + several])
            if not len(batch.start):
                continue
            slots, first = word_features(batch)
            # Documents come in one language each; joined chains show what a switch looks like.
            at, own = joined(chains(batch)), label[k : k + several][batch.owner]
            pairs = at[:, 1:] >= 0
            np.add.at(same, (own[at[:, :-1][pairs]], own[at[:, 1:][pairs]]), 1)
            parts.append((slots.astype(np.int32), first, at, own))
            n += len(first)
        if not n:
            return
        past, past_switch = np.full(self.weights.shape, 1e-6), np.full(self.switch.shape, 1e-6)
        for _ in range(steps):
            slope, pairs = decay / n * self.weights.astype(float), np.zeros_like(self.switch)
            for slots, first, at, own in parts:
                inside = at >= 0
                emission = self.emissions(slots, first)
                found, switches = forward_backward(np.where(inside[:, :, None], emission[at], 0), self.switch, inside)
                error = np.zeros((len(own), len(self.labels)))
                error[at[inside]] = found[inside]
                error = (error - gold[own]) / n
                size = np.diff(np.append(first, len(slots)))
                for j, e in enumerate(error.T):
                    slope[:, j] += np.bincount(slots, np.repeat(e, size), SLOTS)
                pairs += switches
            past += slope**2
            self.weights -= (rate * slope / np.sqrt(past)).astype(np.float32)
            # Languages that never met in a chain keep a small chance of a switch.
            slope = (pairs - same) / n + 0.01 * (self.switch - 4 * np.eye(len(self.labels)))
            past_switch += slope**2
            self.switch = self.switch - 0.1 * slope / np.sqrt(past_switch)


def fit_language_model(known: DataFrame) -> LanguageModel:
    """Learn every ``lang`` of ``known`` (``doc_id``, ``text``, ``lang``) from excerpts of a bounded sample of its documents."""
    room = F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1
    excerpt = F.substr("text", (F.pmod(F.xxhash64("doc_id"), room) + 1).cast("int"), F.lit(EXCERPT))
    rows = sample_of_each(known.where("text is not null and lang is not null").select("doc_id", excerpt.alias("text"), "lang"), "lang", TRAINING_ROWS).toArrow().to_pandas()
    labels, at = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    model = LanguageModel([str(x) for x in labels])
    if len(rows):
        model.fit(list(rows["text"]), at)
    return model


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the words' mass, to the columns of ``docs``.

    Texts that are null or hold no letter are ``und`` with score 0, as are all texts
    if the model has learned no language. Equal shares go to the first language by name.
    """

    docs = docs.drop("lang_pred", "score")
    columns = docs.columns

    def detect(part: pa.RecordBatch) -> dict:
        texts = part.column("text").to_pylist()
        names, shares = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if model.labels:
            batch = Batch(texts)
            letters = np.concatenate([[0], np.cumsum(~NOT_ALPHANUMERIC[batch.bytes])])
            speaks = letters[batch.end] > letters[batch.start]
            words = model.label_words(batch) * speaks[:, None]
            mass = np.stack([np.bincount(batch.owner, w, len(texts)) for w in words.T], 1)
            known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
            names[known] = np.array(model.labels, object)[mass[known].argmax(1)]
            shares[known] = mass[known].max(1) / np.maximum(mass[known].sum(1), 1e-9)
        return {**{k: part.column(k) for k in columns}, "lang_pred": pa.array(names, pa.string()), "score": np.clip(shares, 0, 1)}

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return map_texts(docs, f"{schema}, lang_pred string, score double", detect, PIECE_BYTES)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every text of ``docs``, learning from the rows with a ``lang``.

    Held-out documents never take part in training. Repeated rows give a row each.
    """
    marked = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    model = fit_language_model(marked.where("not held_out"))
    return detect_languages(marked.drop("lang"), model).drop("text")
