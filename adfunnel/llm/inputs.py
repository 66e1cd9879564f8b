"""Locate the input tables and vocabulary files for corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"give the folder of {name} as tokenizer_dir or in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)
