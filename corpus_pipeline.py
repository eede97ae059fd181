"""Corpus pipeline: language filtering, toxicity filtering, near-deduplication, decontamination and sequence packing.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, from which it reads training
examples or the benchmark. The four filters return the retained rows with all columns unchanged, regardless of column
names. They evaluate only the text, in full and at any length, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketrail.llm.corpus import (
    train_language_classifier,
    read_table,
    train_toxicity_model,
)
from ticketrail.llm.decontamination.leaks import drop_contaminated
from ticketrail.llm.packing import pack_documents
from ticketrail.llm.similarity.classes import drop_near_duplicates
from ticketrail.llm.toxicity.model import TOXICITY_THRESHOLD
from ticketrail.sources.scratch import materialize, workspace

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below the minimum for every trained language."""
    return docs.filter(
        train_language_classifier(spark, sf_dir).predict("text")["score"]
        >= MIN_LANGUAGE_SCORE
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a toxic window. Null texts, empty texts and duplicates of clean rows are kept."""
    return docs.filter(
        train_toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID. Null and empty texts count as equal."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a benchmark item. Null texts, empty texts and duplicates of clean rows are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the sequences of all rows into batches. A null or empty text becomes a single end-of-text token."""
    return pack_documents(docs)


FILTER_STAGES = [
    ("language", keep_known_languages),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch_dir:
        for stage_name, stage in FILTER_STAGES:
            is_last = stage_name == FILTER_STAGES[-1][0]
            docs = materialize(
                stage(spark, docs, sf_dir), stage_name, None if is_last else scratch_dir
            )
    return docs
