"""Detect benchmark contamination in a corpus using fuzzy substring matching."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_texts, cache_per_worker
from adfunnel.llm.kernels.edit_matching import FuzzyMatcher
from adfunnel.llm.kernels.words import normalize_text
from adfunnel.llm.spans import sanitize_text
from adfunnel.sources.scratch import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, distance: int>>"
LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


def with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_percent: int = 10,
    text_col: str = "text",
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and edit ``distance`` of each matching item.

    Documents are compared with the benchmark's (``item_id``, ``text``) rows ignoring case,
    punctuation and extra whitespace. An item matches if its Levenshtein distance to some substring
    is at most ``error_percent`` of the item's length, rounded down. Matching is exhaustive, so
    exclude benchmark items that are short enough to occur by chance.

    Leaks are sorted by id. Items and documents with no letters or digits never match, duplicate
    items are reported once, and a null ``item_id`` is reported as null.

    The corpus is never shuffled. The benchmark is broadcast in blocks of about ``block_chars``
    characters, with one corpus scan per block.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items_df = items_df.filter(F.col("text") != "").distinct()
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    df = docs_df.select(
        F.struct("*").alias("doc"), F.array().cast(LEAKS_TYPE).alias("leaks")
    )
    for i in range(n_blocks):
        df = materialize(df, "leaks") if i else df
        block = items_df.filter(block_id == i).toArrow()
        leaks = _find_leaks(
            docs_df.sparkSession, F.col(f"doc.{text_col}"), block, error_percent
        )
        df = df.withColumn("leaks", F.concat("leaks", leaks))
    passthrough_cols = [
        F.col("doc")[name].alias(name) for name in docs_df.drop("leaks").columns
    ]
    return df.select(*passthrough_cols, F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_percent: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which ``with_leaks`` finds a match, leaving the rest unchanged."""
    nested_df = docs_df.select(F.struct("*").alias("row"))
    annotated_df = with_leaks(nested_df, benchmark_df, error_percent, f"row.{text_col}")
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def _find_leaks(
    spark: SparkSession, text: Column, items: pa.Table, error_percent: int
) -> Column:
    def build_matcher() -> tuple[list[int | None], FuzzyMatcher]:
        normalized = normalize_text(items["text"]).to_pylist()
        ids = [
            id_
            for id_, x in zip(items["item_id"].to_pylist(), normalized, strict=True)
            if x
        ]
        patterns = [pattern for pattern in normalized if pattern]
        return ids, FuzzyMatcher(
            patterns, [len(x) * error_percent // 100 for x in patterns]
        )

    get_matcher = cache_per_worker(spark, build_matcher)

    def find_matches(texts: pa.Array) -> pa.Array:
        ids, matcher = get_matcher()
        matches = map(matcher.find, normalize_text(texts).to_pylist())
        return pa.array(
            [[(ids[i], hits[i]) for i in hits] for hits in matches], LEAKS_ARROW_TYPE
        )

    return map_texts(find_matches, text, LEAKS_TYPE)
