"""Shared document classifier helpers: training samples, the holdout split and model persistence."""

from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.sources import files

Model = TypeVar("Model")

N_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% fold held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % N_FOLDS == 0, F.lit(False)
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled documents outside the holdout.

    Sampling by a hash of ``doc_id`` is deterministic, and only the sampled texts are shuffled.
    Null ids, labels other than 0 and 1, and documents with conflicting labels are ignored.
    Duplicate ids produce one example, with the lexicographically greatest text.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1) & ~is_held_out()
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter("label IN (0, 1)")
    )
    sample = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sampled_docs = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return examples.select("text", F.col("label").cast("int"))


def save_model(spark: SparkSession, path: str, model: Model) -> None:
    """Write a quality or toxicity model to a new JSON file."""
    files.create_json(spark, path, asdict(model))


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    return model_class(**files.read_json(spark, path))
