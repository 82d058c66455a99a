"""The corpus pipeline: clean, deduplicate and mix a table of documents.

Every stage takes ``(spark, docs, source_dir)`` and returns a table that is written
and read again before the next one starts. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.llm import decontamination, language, lines, near_duplicates, sampling
from flatlake.llm.jobs import table
from flatlake.llm.store import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without text in any language; name the language of the others.

    A text that mixes languages stays, under the one with most of its words. If no
    document names its language, there is none to learn and ``lang`` stays as it is.
    """
    docs = docs.select(*COLUMNS)
    model = language.fit_language_model(docs)
    if not model.labels:
        return docs.where(r"text RLIKE '\\p{L}'")
    found = language.detect_languages(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete runs of lines that occurred before; documents with no words left go."""
    cleaned = lines.remove_repeated_lines(docs.select(*COLUMNS))
    left = cleaned.where(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    gone = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    copies = decontamination.find_benchmark_copies(docs, table(spark, source_dir, "benchmark")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and draw documents so that sources reach their share; ``copies`` is how often each is taken."""
    drawn = sampling.draw_counts(docs).where("taken > 0")
    drawn = drawn.select(F.col("doc_id").alias("id"), (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.join(drawn.dropDuplicates(["id"]), F.col("doc_id").eqNullSafe(F.col("id"))).select(*COLUMNS, "copies")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
