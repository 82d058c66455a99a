"""Score texts with a Katz backoff model of word pairs.

Seen pairs have their count, lowered by Good-Turing discounts; what that sets free
goes to the unseen pairs of the same first word, in proportion to the single-word
model. The backoff weight of each word makes its probabilities add up to one.

The most frequent words have numbers; the others form one class, inside which a word
has its own share. A pair of numbers fits in 38 bits: six choose a bucket at least and
32 travel. Each bucket meets in one group that counts its pairs over all training
texts and looks up those of all texts, so no pair is sent twice and the counts end up
in a table with a row for each bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.folds import held_out
from flatlake.llm.store import stored
from flatlake.llm.words import Batch, each_row, map_texts

# Words with a number of their own.
VOCABULARY = (1 << 19) - 2
WORD_BITS = 19
OTHER, END = 0, 1
# Pairs seen more often keep their count.
TRUSTED = 5
# Words that a bucket holds, about.
BUCKET_WORDS = 2_000_000
# Spreads pairs over buckets; odd, so that no two pairs fall together.
_SPREAD = np.uint64(0x1B873593CC9E2D51)
_UNSPREAD = np.uint64(pow(int(_SPREAD), -1, 1 << 2 * WORD_BITS))
_PAIR_MASK = np.uint64((1 << 2 * WORD_BITS) - 1)


@dataclass
class Vocabulary:
    """Numbers and training counts of words; ``counts`` is by number."""

    hashes: np.ndarray  # sorted; the numbers follow their order
    counts: np.ndarray
    tokens: int  # in training texts, ends included
    distinct: int

    def number(self, words: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        return (np.where(self.hashes[at] == distinct, at + 2, OTHER) if len(self.hashes) else np.zeros(len(distinct), np.int64))[inverse]

    @property
    def single(self) -> np.ndarray:
        """Probability of each number alone; the class of other words has one count more, for unseen ones."""
        counts = self.counts.astype(float)
        counts[OTHER] += 1
        return counts / counts.sum()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word, by its hash, in the training rows of ``docs``."""

    def count(part: pa.RecordBatch) -> dict:
        word, n = np.unique(Batch(part.column("text").to_pylist()).word_hashes(lower=True), return_counts=True)
        return {"word": word.view(np.int64), "n": n}

    return map_texts(docs.where("not held_out"), "word long, n long", count).groupBy("word").agg(F.sum("n").alias("n"))


def choose_vocabulary(words: DataFrame, texts: int) -> Vocabulary:
    """Number the words from the smallest count on that leaves at most ``VOCABULARY`` of them; each training text adds one end.

    Counts are told apart in steps of a sixteenth of a power of two, which keeps the table of their frequencies small.
    """
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    steps = words.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect()
    least, room = 1 << 62, VOCABULARY
    for step in steps:
        room -= step["words"]
        least = step["n"] if room >= 0 else least
    top = words.where(F.col("n") >= least).toArrow()
    hashes, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(hashes)
    counts = np.concatenate([[total[0] - n.sum(), texts], n[order]]).astype(np.int64)
    return Vocabulary(hashes[order], counts, total[0] + texts, total[1] + (texts > 0))


def _tokens(part: pa.RecordBatch, vocabulary: Vocabulary) -> tuple[Batch, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a piece; numbers of all tokens with an end after each text, and their texts."""
    batch = Batch(part.column("text").to_pylist())
    hashes = batch.word_hashes(lower=True)
    numbers = np.insert(vocabulary.number(hashes), batch.first[1:], END)
    return batch, hashes, numbers, np.repeat(np.arange(len(batch)), batch.counts + 1)


def _pairs_by_bucket(docs: DataFrame, shared, bits: int) -> DataFrame:
    """The distinct pairs of each text with their numbers of occurrences, packed by bucket."""

    def pack(part: pa.RecordBatch) -> dict:
        _, _, numbers, owner = _tokens(part, Vocabulary(**shared.value))
        before = np.concatenate([[END], numbers[:-1]])  # a text begins after an end
        pair = ((before.astype(np.uint64) << np.uint64(WORD_BITS)) | numbers.astype(np.uint64)) * _SPREAD & _PAIR_MASK
        bucket = pair >> np.uint64(2 * WORD_BITS - bits)
        held, row = part.column("held_out").to_numpy(zero_copy_only=False), part.column("row").to_numpy()
        # In order: held out or not, bucket, text, pair.
        group = (held[owner].astype(np.uint64) << np.uint64(bits)) | bucket
        order = (group << np.uint64(46)) | (owner.astype(np.uint64) << np.uint64(32)) | (pair & np.uint64(0xFFFFFFFF))
        order, times = np.unique(order, return_counts=True)
        group, owner = order >> np.uint64(46), (order >> np.uint64(32) & np.uint64(0x3FFF)).astype(np.int64)
        edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)) if len(group) else [0]
        out = {k: [] for k in ("bucket", "held_out", "rows", "sizes", "pairs", "times")}
        for a, b in zip(edges[:-1], edges[1:]):
            texts, sizes = np.unique(owner[a:b], return_counts=True)
            out["bucket"].append(int(group[a]) & ((1 << bits) - 1))
            out["held_out"].append(bool(group[a] >> np.uint64(bits)))
            for name, values in (("rows", row[texts]), ("sizes", sizes.astype(np.int32)), ("pairs", order[a:b].astype(np.uint32)), ("times", times[a:b].astype(np.int32))):
                out[name].append(values.tobytes())
        return {k: pa.array(v, t) for (k, v), t in zip(out.items(), (pa.int32(), pa.bool_(), *[pa.binary()] * 4))}

    return map_texts(docs, "bucket int, held_out boolean, rows binary, sizes binary, pairs binary, times binary", pack)


def _count_pairs(packed: DataFrame) -> DataFrame:
    """Count the pairs of each bucket in the training texts, and look up those of every text.

    Gives the rows of ``packed`` with ``counts``, and one row without ``rows`` for each
    bucket: its distinct pairs and their counts.
    """

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint32) for x in table.column("pairs").to_pylist()]
        times = [np.frombuffer(x, np.int32) for x in table.column("times").to_pylist()]
        held = table.column("held_out").to_pylist()
        seen = np.concatenate([np.zeros(0, np.uint32), *(p for p, h in zip(parts, held) if not h)])
        weight = np.concatenate([np.zeros(0, np.int32), *(t for t, h in zip(times, held) if not h)])
        known, inverse = np.unique(seen, return_inverse=True)
        n = np.bincount(inverse, weight, len(known)).astype(np.int32)
        counts = []
        for pairs in parts:
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            counts.append((np.where(known[at] == pairs, n[at], 0) if len(known) else np.zeros(len(pairs))).astype(np.int32).tobytes())
        # Only texts that were held out have unseen pairs, which must be known later.
        pairs = [p.tobytes() if h else None for p, h in zip(parts, held)]
        out = {"bucket": table.column("bucket").to_pylist(), "rows": table.column("rows").to_pylist(), "sizes": table.column("sizes").to_pylist(), "pairs": pairs, "times": table.column("times").to_pylist(), "counts": counts}
        for name, value in (("bucket", out["bucket"][0]), ("rows", None), ("sizes", None), ("pairs", known.tobytes()), ("times", None), ("counts", n.tobytes())):
            out[name].append(value)
        return pa.table({k: pa.array(v, pa.int32() if k == "bucket" else pa.binary()) for k, v in out.items()})

    return packed.groupBy("bucket").applyInArrow(count, "bucket int, rows binary, sizes binary, pairs binary, times binary, counts binary")


def _numbers(pairs: np.ndarray, bucket: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second word of pairs from their 32 bits and their bucket."""
    high = np.uint64((bucket << (2 * WORD_BITS - bits)) >> 32 << 32)
    pair = (pairs.astype(np.uint64) | high) * _UNSPREAD & _PAIR_MASK
    return (pair >> np.uint64(WORD_BITS)).astype(np.int64), (pair & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing factor for each count up to ``TRUSTED``; ``seen[r]`` pairs have the count ``r``.

    Where the numbers are too few or too odd for a factor between 0 and 1, half a
    count is taken off instead.
    """
    r = np.arange(1, TRUSTED + 1)
    with np.errstate(all="ignore"):
        common = (TRUSTED + 1) * seen[TRUSTED + 1] / seen[1]
        factor = ((r + 1) * seen[r + 1] / (r * seen[r]) - common) / (1 - common)
    return np.concatenate([[0], np.where((factor > 0) & (factor < 1), factor, (r - 0.5) / r)])


def _lowered(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= TRUSTED, factor[np.minimum(counts, TRUSTED)], 1)


def _backoff_weights(table: DataFrame, shared, factor: np.ndarray, bits: int) -> np.ndarray:
    """Backoff weight of each number: the mass left to unseen pairs over their mass alone."""

    def add(batches):
        vocabulary = Vocabulary(**shared.value)
        single = vocabulary.single
        for bucket, pairs, counts in each_row(batches):
            if not pairs:  # held-out texts alone have pairs here
                continue
            first, second = _numbers(np.frombuffer(pairs, np.uint32), bucket, bits)
            word, inverse = np.unique(first, return_inverse=True)
            used = np.bincount(inverse, _lowered(np.frombuffer(counts, np.int32), factor), len(word))
            yield pa.RecordBatch.from_pydict({"word": word, "used": used, "alone": np.bincount(inverse, single[second], len(word))})

    sums = table.select("bucket", "pairs", "counts").mapInArrow(add, "word long, used double, alone double")
    sums = sums.groupBy("word").agg(F.sum("used").alias("used"), F.sum("alone").alias("alone")).toArrow()
    used, alone = np.zeros((2, len(shared.value["counts"])))
    word = sums.column("word").to_numpy()
    used[word], alone[word] = sums.column("used").to_numpy(), sums.column("alone").to_numpy()
    # Every word has been followed once more, by something unseen, so that some mass is always left.
    return (1 - used / (shared.value["counts"] + 1)) / np.maximum(1 - alone, 1e-12)


def _pair_scores(looked_up: DataFrame, shared, factor: np.ndarray, weights, bits: int) -> DataFrame:
    """Sum over each text's pairs in a bucket of the logarithm of their probability, but for seen first words."""

    def score(batches):
        vocabulary = Vocabulary(**shared.value)
        single = vocabulary.single
        for bucket, rows, sizes, pairs, times, counts in each_row(batches):
            counts = np.frombuffer(counts, np.int32)
            value = np.log10(np.maximum(_lowered(counts, factor), 1e-300))
            if pairs is not None:
                new = np.flatnonzero(counts == 0)
                first, second = _numbers(np.frombuffer(pairs, np.uint32)[new], bucket, bits)
                # The first word's count is taken off for all pairs elsewhere.
                value[new] = np.log10(weights.value[first] * single[second] * (vocabulary.counts[first] + 1))
            sizes = np.frombuffer(sizes, np.int32)
            total = np.add.reduceat(value * np.frombuffer(times, np.int32), np.cumsum(sizes) - sizes)
            yield pa.RecordBatch.from_pydict({"row": np.frombuffer(rows, np.int64), "score": total})

    return looked_up.select("bucket", "rows", "sizes", "pairs", "times", "counts").mapInArrow(score, "row long, score double")


def _word_scores(docs: DataFrame, shared) -> DataFrame:
    """What the numbers of a text's tokens say alone, and the hashes of its other words."""

    def score(part: pa.RecordBatch) -> dict:
        vocabulary = Vocabulary(**shared.value)
        batch, hashes, numbers, owner = _tokens(part, vocabulary)
        n, named = len(batch), numbers != OTHER
        base = np.log10((vocabulary.counts[numbers] + 1) / (vocabulary.tokens + vocabulary.distinct + 1))
        before = np.concatenate([[END], numbers[:-1]])
        other = ~named[numbers != END] if n else named
        cuts = np.concatenate([[0], np.cumsum(other)])[batch.first]
        return {
            **{k: part.column(k) for k in ("row", "doc_id", "held_out")},
            "n_tokens": batch.counts + 1,
            "n_known": np.bincount(owner, named & (vocabulary.counts[numbers] > 0), n).astype(np.int64),
            "base_score": np.bincount(owner, np.where(named, base, 0), n),
            "score": -np.bincount(owner, np.log10(vocabulary.counts[before] + 1), n),
            "others": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[other].view(np.int64))),
        }

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, others array<long>"
    return map_texts(docs, schema, score)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` under a model learned from those not held out.

    Tokens are the words in lower case and one end. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with one added to each count) and ``score`` (the
    backoff model). Null and empty texts are an end alone. Repeated rows are scored
    alike and all count in training, as do rows without an id. All words that training
    has not seen count as one event.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out(F.col("doc_id"), 7, 2).alias("held_out"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    context = docs.sparkSession.sparkContext
    words = stored(count_words(docs), "word-counts")
    vocabulary = choose_vocabulary(words, docs.where("not held_out").count())
    shared = context.broadcast(vars(vocabulary))
    bits = max(6, int(np.ceil(np.log2(max(vocabulary.tokens, 1) / BUCKET_WORDS))))

    counted = stored(_count_pairs(_pairs_by_bucket(docs, shared, bits)), "pair-counts")
    table, looked_up = counted.where("rows is null"), counted.where("rows is not null")

    def tally(batches):
        for (counts,) in each_row(batches):
            n = np.bincount(np.minimum(np.frombuffer(counts, np.int32), TRUSTED + 2), minlength=TRUSTED + 3)
            yield pa.RecordBatch.from_pydict({"r": np.arange(len(n)), "n": n})

    seen = np.zeros(TRUSTED + 3)
    for row in table.select("counts").mapInArrow(tally, "r long, n long").groupBy("r").agg(F.sum("n").alias("n")).collect():
        seen[row["r"]] = row["n"]
    factor = discounts(seen)
    weights = context.broadcast(_backoff_weights(table, shared, factor, bits))

    texts = stored(_word_scores(docs, shared), "text-scores")
    # Words of the class of other words: their own counts, and their share of the class.
    rare = texts.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    n = F.coalesce("n", F.lit(0))
    inside = int(vocabulary.counts[OTHER]) + vocabulary.distinct - int(vocabulary.counts[END] > 0) - len(vocabulary.hashes)
    rare = rare.join(words, "word", "left").select(
        "row",
        (F.col("times") * (n > 0).cast("long")).alias("n_known"),
        (F.col("times") * F.log10((n + 1) / float(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
        (F.col("times") * F.log10((n + 1) / float(inside + 1))).alias("score"),
        F.lit(0).alias("copies"),
    )
    pairs = _pair_scores(looked_up, shared, factor, weights, bits).select("row", F.lit(0).alias("n_known"), F.lit(0.0).alias("base_score"), "score", F.lit(0).alias("copies"))
    own = texts.select("row", "n_known", "base_score", "score", F.lit(1).alias("copies"))
    sums = own.union(rare).union(pairs).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_known", "base_score", "score", "copies")])
    sums = sums.select("row", *[(F.col(c) / F.col("copies")).alias(c) for c in ("n_known", "base_score", "score")])
    return texts.select("row", "doc_id", "held_out", "n_tokens").join(sums, "row").select(
        "doc_id", "held_out", "n_tokens", F.col("n_known").cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
