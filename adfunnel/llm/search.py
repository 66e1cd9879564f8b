"""Exact top-k search by integer inner product, with MaxScore pruning in every shard.

Documents and queries are sparse vectors with columns ``id``, ``terms`` and ``weights``. The last
two are equal-length arrays of non-null integers, and terms are unique within a row. Weights may be
negative. ``quantize_vectors`` converts dense embeddings to this format.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.kernels.max_score import search_shard
from adfunnel.operators.ordering import top_n_per_group
from adfunnel.session import shuffle_partitions


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Convert dense vectors to sparse ones, with the index as term and floor(scale * x) as weight.

    Vectors that are null or contain a null or non-finite component are dropped. Shorter vectors
    are treated as zero-padded.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    entries = F.transform(
        vector,
        lambda x, i: F.struct(i.alias("term"), F.floor(x * scale).alias("weight")),
    )
    nonzero = F.filter(entries, lambda entry: entry["weight"] != 0)
    sparse_df = df.filter(is_finite).select(
        F.col(id_column).alias("id"), nonzero.alias("entries")
    )
    return sparse_df.selectExpr(
        "id", "entries.term AS terms", "entries.weight AS weights"
    )


def search_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 16384,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id`` and ``score`` for each query's top ``k`` hits.

    Every document is a candidate, scoring 0 if it shares no terms, and ties go to the smaller id.
    ``skip_own_id`` excludes the document with the same id as the query. Rows with nulls are
    dropped, ids are deduplicated by keeping the greatest vector, and other columns are ignored.
    The result is empty if either input is empty. Scores that exceed 62 bits raise an error.

    Both inputs are hash-partitioned into blocks of about ``block_rows``. A task indexes one shard
    of documents and searches it for one block of queries; only its top ``k`` per query are merged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_blocks, n_shards = (
        max(1, math.ceil(x.count() / block_rows)) for x in (queries, documents)
    )
    query_df = _replicate_across_blocks(
        queries, "block", n_blocks, "shard", n_shards
    ).withColumn("asks", F.lit(True))
    doc_df = _replicate_across_blocks(
        documents, "shard", n_shards, "block", n_blocks
    ).withColumn("asks", F.lit(False))

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"]
        return search_shard(
            tile.filter(is_query), tile.filter(pc.invert(is_query)), k, skip_own_id
        )

    # Tiles are small but compute-heavy, so assign them round-robin instead of coalescing by size.
    n_tasks = min(
        n_blocks * n_shards, max(n_shards, shuffle_partitions(queries.sparkSession))
    )
    task = ((F.col("block") * n_shards + F.col("shard")) % n_tasks).cast("int")
    tiles_df = (
        query_df.unionByName(doc_df)
        .withColumn("task", task)
        .repartitionById(n_tasks, "task")
    )
    candidates_df = tiles_df.groupBy("task", "block", "shard").applyInArrow(
        search_tile, "query_id long, id long, score long"
    )
    top_k_df = top_n_per_group(candidates_df, ["query_id"], [F.desc("score"), "id"], k)
    return top_k_df.select("query_id", F.col("place").alias("rank"), "id", "score")


def _replicate_across_blocks(
    df: DataFrame,
    block_column: str,
    n_blocks: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Deduplicate by id, hash into blocks, and replicate once per block of the other input."""
    typed_df = df.select(
        F.col("id").cast("long"),
        *[F.col(x).cast("array<bigint>") for x in ("terms", "weights")]
    )
    deduped_df = (
        typed_df.dropna()
        .groupBy("id")
        .agg(F.max(F.struct("terms", "weights")).alias("vector"))
    )
    return deduped_df.select(
        "id",
        "vector.*",
        F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias(block_column),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))).alias(
            replica_column
        ),
    )
