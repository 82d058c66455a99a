"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.llm import (
    decontamination,
    language,
    language_model,
    lines,
    near_duplicates,
    personal_data,
    quality,
    ranking,
    repetition,
    sampling,
    substrings,
    toxicity,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repetition_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts, base rules and verdict of every document."""
    return repetition.repetition_rules(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    drawn = sampling.draw_counts(table(spark, source_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the rows that name theirs."""
    return language.identify_languages(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return substrings.remove_repeated_passages(table(spark, source_dir, "documents")).drop("kept_text")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred before."""
    return lines.remove_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"))


def benchmark_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, also with other values."""
    return decontamination.find_benchmark_copies(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def near_duplicates_by_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, by shingles of four words."""
    return near_duplicates.near_duplicate_groups(table(spark, source_dir, "documents"), shingle=4)


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a language model of the training part."""
    return language_model.score_texts(table(spark, source_dir, "documents"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best documents for every item of the benchmark."""
    return ranking.best_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def personal_data_by_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of items of each common kind of personal data in every document, and where they are.

    ``spans`` lists all items as kind:start:end; ``base_sha256`` is the digest of
    the same list without the kinds that need an introducing word or a scheme.
    """
    found = personal_data.find_personal_data(table(spark, source_dir, "documents"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    by_form = "filter(spans, s -> s.kind IN ({}))".format(", ".join(f"'{kind}'" for kind in personal_data.FORMS))
    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in personal_data.FORMS],
        F.sha2(F.expr(listed(by_form)), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"),
    )
