"""Pipeline that cleans and tokenizes raw documents.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the data directory with the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns the same
columns as its input. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.byte_bpe import ByteBpe
from adfunnel.llm.decontamination import drop_contaminated
from adfunnel.llm.inputs import BYTE_RANKS_FILE, read_table, resolve_vocabulary_path
from adfunnel.llm.jobs import MIN_QUALITY, train_quality_model
from adfunnel.llm.near_duplicates import drop_near_duplicates
from adfunnel.llm.personal_data import fit_span_models, redact
from adfunnel.llm.spans import sanitize_text
from adfunnel.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the labelled documents in ``sf_dir``.

    Each row is scored on its text only. Null text is treated as empty.
    """
    return docs.filter(train_quality_model(spark, sf_dir).score() >= MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per group of near-duplicates (at least 80% five-word shingle overlap).

    Null and blank texts are never near-duplicates; rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item within 10% edit distance. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, and recompute ``n_chars`` where the text changed.

    No rows are dropped. Rows without PII are unchanged, including their nulls.
    """
    return redact(docs, fit_span_models(docs), length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Null or empty text yields no tokens. Overwrites those columns and drops ``decoded`` if present.
    """
    tokenizer = ByteBpe.load(resolve_vocabulary_path(BYTE_RANKS_FILE))
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded") == sanitize_text("text").cast("binary"),
    }
    return tokenizer.round_trip(docs).withColumns(metrics).drop("decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
