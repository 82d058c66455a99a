"""Quality classifier: boosted trees over statistics of each document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.llm.boosting import fit_trees
from flatlake.llm.folds import held_out, training_sample
from flatlake.llm.repetition import repetition_counts
from flatlake.llm.store import stored
from flatlake.llm.words import Batch, map_texts, repeats

# Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 40_000
GOOD_SCORE = 0.3


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


# Shares of bytes that tell prose from tables, shouting, markup and noise.
BYTE_GROUPS = {
    "upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _bytes("abcdefghijklmnopqrstuvwxyz"),
    "digit": _bytes("0123456789"),
    "stop": _bytes(".?"),
    "comma": _bytes(",;:"),
    "exclamation": _bytes("!"),
    "bar": _bytes("|"),
    "symbol": _bytes("#*$%&<>{}[]\\/=+_~^@"),
    "newline": _bytes("\n"),
    "other": np.arange(256) >= 128,
}


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """A row of statistics for each text; all but the length do not depend on its size."""
    batch, counts = Batch(texts), repetition_counts(texts)
    n, owner, words = len(batch), batch.owner, np.maximum(batch.counts, 1)
    length = (batch.end - batch.start).astype(float)
    mean = np.bincount(owner, length, n) / words
    spread = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / words - mean**2, 0))
    _, again = repeats(batch.word_hashes(lower=True) ^ (owner.astype(np.uint64) << np.uint64(40)))
    size = np.maximum(np.diff(batch.offsets) - 1, 1)
    columns = [np.log1p(batch.counts), mean, spread, np.bincount(owner[again], minlength=n) / words]
    columns += [np.bincount(owner[length > 20], minlength=n) / words, np.bincount(owner[length == 1], minlength=n) / words]
    columns += [batch.per_text(group[batch.bytes]) / size for group in BYTE_GROUPS.values()]
    columns += [counts[k] / words for k in ("n_dup_lines", "n_repeat_words")]
    columns += [counts[k] for k in ("dup_line_share", "dup_5gram_share", "dup_10gram_share")]
    return np.stack(columns, 1)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` for quality, learning from ``labels.quality``.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a
    score of 0.3 on). Held-out documents never take part in training. Null and empty
    texts are scored as texts without words; repeated rows give a row each; null
    labels are left out, and without labels every score is one half.
    """

    def describe(part: pa.RecordBatch) -> dict:
        found = text_statistics(part.column("text").to_pylist())
        return {"doc_id": part.column("doc_id"), "features": pa.array(list(found), pa.list_(pa.float64()))}

    described = stored(map_texts(docs.select("doc_id", "text"), "doc_id long, features array<double>", describe), "quality-features")
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null and doc_id is not null")
    known = known.where(~held_out(F.col("doc_id"), 5, 0)).dropDuplicates(["doc_id"])
    sample = training_sample(known.join(described, "doc_id"), TRAINING_ROWS).select("features", "label").toArrow()
    width = len(text_statistics([None])[0])
    x = sample.column("features").combine_chunks().flatten().to_numpy().reshape(-1, width)
    model = fit_trees(x, sample.column("label").to_numpy().astype(float))

    def score(batches):
        for part in batches:
            rows = part.column("features").flatten().to_numpy().reshape(-1, width)
            found = model.score(rows)
            columns = [part.column("doc_id"), part.column("held_out"), pa.array(found), pa.array((found >= GOOD_SCORE).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    return described.withColumn("held_out", held_out(F.col("doc_id"), 5, 0)).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int"
    )
