"""Read corpus tables, each stored as a `<table>.parquet` file or directory, and train classifiers on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.llm.language import LanguageClassifier, fit_language_classifier
from ticketrail.llm.toxicity.model import ToxicityModel
from ticketrail.llm.toxicity.training import fit_toxicity_model
from ticketrail.sources.folders import Folder

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "toxic"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "url_rules": ["host", "path", "action"],
    "redirects": ["source", "target"],
    "embeddings": ["vec_id", "embedding", "label"],
}


def read_table(
    spark: SparkSession, corpus_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read a table listed in `TABLE_COLUMNS`, selecting its standard columns plus any job-specific `extra_columns`."""
    df = spark.read.parquet((Folder(spark, corpus_dir) / f"{name}.parquet").path)
    return df.select(*TABLE_COLUMNS[name], *extra_columns)


def has_table(spark: SparkSession, corpus_dir: str, name: str) -> bool:
    """Return whether an optional table exists in the corpus directory."""
    return (Folder(spark, corpus_dir) / f"{name}.parquet").exists()


def is_language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from language classifier training."""
    return _assign_fold(4).eqNullSafe(2)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from toxicity model training."""
    return _assign_fold(5).eqNullSafe(0)


def train_language_classifier(
    spark: SparkSession, corpus_dir: str
) -> LanguageClassifier:
    """Train the language classifier on the documents outside the holdout set."""
    return fit_language_classifier(
        read_table(spark, corpus_dir, "documents").filter(~is_language_holdout())
    )


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity_model(read_table(spark, corpus_dir, "documents"), labels)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
