"""Top-k maximum inner product search, without materializing the query-item cross join.

Queries have ``query_id`` and ``vec``; items have ``item_id``, ``vec`` and any additional columns.
The result has one row per query: ``query_id`` and ``matches``, an array of the item's columns
(excluding ``vec``) and ``score``, the dot product, sorted by descending score and then by item id.
"""

import math
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from adfunnel.kernels.arrays import to_matrix
from adfunnel.kernels.top_scores import ItemBlock
from adfunnel.operators.ordering import top_n_per_group, collect_top_n
from adfunnel.operators.skew import lookup_join, repartition_by_size
from adfunnel.session import BroadcastValue
from adfunnel.sizes import collect_within_limit
from adfunnel.sources.scratch import materialize

# Maximum number of items to broadcast or hold in one task: about 60 MB with ten factors.
MAX_BLOCK_ITEMS = 500_000
# Queries per task when there are too many items to broadcast.
SHARD_QUERIES = 200_000
QUERY_BYTES_PER_TASK = 8 * 2**20

# Approximate search: the number of probe queries to sample, and the initial matches per probe.
N_PROBE_QUERIES = 1024
INITIAL_DEPTH = 32
BATCHES_PER_BLOCK = 32


def find_exact_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
    max_block_items: int = MAX_BLOCK_ITEMS,
) -> DataFrame:
    """Return the exact top k per query, omitting the (query_id, item_id) pairs in ``exclude``.

    Items are broadcast if they fit in one block. Otherwise they are split into blocks, each block
    is scored against every query shard, and the per-block top k results are merged.
    """
    schema = _match_schema(items)
    local_items = collect_within_limit(items, max_block_items)
    if local_items is None:
        return _match_by_blocks(queries, items, k, exclude, decimals, max_block_items)
    if local_items.num_rows == 0:
        return queries.select(
            "query_id", F.array().cast(schema[1].dataType).alias("matches")
        )

    queries = repartition_by_size(
        queries.select("query_id", "vec"), "query_id", QUERY_BYTES_PER_TASK
    )
    if exclude is not None:
        item_ids = queries.sparkSession.createDataFrame(local_items.select(["item_id"]))
        queries = queries.join(_group_exclusions(exclude, item_ids), "query_id", "left")
    load_block = BroadcastValue(queries.sparkSession, ItemBlock(local_items)).load

    def search(batches):
        block = load_block()
        for batch in filter(len, batches):
            excluded = batch["excluded"] if "excluded" in batch.schema.names else None
            matches = block.best(to_matrix(batch["vec"]), k, excluded, decimals)
            yield pa.record_batch({"query_id": batch["query_id"], "matches": matches})

    return queries.mapInArrow(search, schema)


def _match_schema(items: DataFrame) -> StructType:
    match_type = StructType()
    for field in items.drop("vec").schema:
        match_type.add(field.name, field.dataType)
    match_type.add("score", "double")
    return StructType().add("query_id", "long").add("matches", ArrayType(match_type))


def _group_exclusions(exclude: DataFrame, items: DataFrame) -> DataFrame:
    """Collect excluded ids found in ``items`` per query (and block), bounded by the block size."""
    matched = lookup_join(exclude.select("query_id", "item_id"), items, "item_id")
    keys = [name for name in matched.columns if name != "item_id"]
    return (
        matched.distinct()
        .groupBy(keys)
        .agg(F.collect_list("item_id").alias("excluded"))
    )


def _match_by_blocks(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None,
    decimals: int | None,
    max_block_items: int,
) -> DataFrame:
    schema = _match_schema(items)
    n_blocks = math.ceil(items.count() / max_block_items)
    n_shards = max(1, math.ceil(queries.count() / SHARD_QUERIES))
    items = items.withColumn("block", F.pmod(F.hash("item_id"), F.lit(n_blocks)))
    queries = queries.select(
        "query_id",
        "vec",
        F.pmod(F.hash("query_id"), F.lit(n_shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
    )
    if exclude is not None:
        exclusions = _group_exclusions(exclude, items.select("item_id", "block"))
        queries = queries.join(exclusions, ["query_id", "block"], "left")
    items = items.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )

    def search(shard, block_rows):
        if not shard.num_rows or not block_rows.num_rows:
            return pa.table({})
        excluded = (
            shard["excluded"].combine_chunks()
            if "excluded" in shard.schema.names
            else None
        )
        block = ItemBlock(block_rows.drop_columns(["block", "shard"]))
        matches = block.best(to_matrix(shard["vec"]), k, excluded, decimals)
        return pa.table({"query_id": shard["query_id"], "matches": matches})

    cogrouped = queries.groupBy("block", "shard").cogroup(
        items.groupBy("block", "shard")
    )
    scored = cogrouped.applyInArrow(search, schema).select(
        "query_id", F.inline_outer("matches")
    )
    sort_score = F.col("score") if decimals is None else F.round("score", decimals)
    order_by = [sort_score.desc_nulls_last(), "item_id"]
    merged = collect_top_n(
        scored, ["query_id"], order_by, k, scored.columns[1:], "matches"
    )
    matches = F.filter("matches", lambda match: match.item_id.isNotNull())
    return merged.withColumn("matches", matches)


def find_approximate_matches(
    queries: DataFrame, items: DataFrame, k: int, *, recall: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return the approximate top k per query, using an exact search over a candidate pool.

    Few items appear in any query's top k, so a seeded sample of probe queries is scored against
    all items and their top matches form the pool. The fraction of a probe's top k also retrieved
    by other probes is a leave-one-out estimate of recall for unsampled queries. The pool uses the
    smallest depth that meets the expected ``recall`` over all queries. In the worst case it
    contains all items and the result is exact.
    """
    random_order = queries.select("query_id", "vec").orderBy(
        F.xxhash64("query_id", F.lit(seed))
    )
    probes = random_order.limit(N_PROBE_QUERIES).toArrow()
    unsampled_fraction = 1 - len(probes) / max(queries.count(), 1)
    required_recall = 1 - (1 - recall) / max(unsampled_fraction, 1 - recall, 1e-12)
    # For each probe with an item in its top k, the item's best rank among the other probes.
    leave_one_out_ranks = F.transform(
        F.filter("places", lambda rank: rank <= k),
        lambda _, i: F.coalesce(F.get("places", (i == 0).cast("int")), F.lit(math.inf)),
    )
    depth = max(k, INITIAL_DEPTH)
    while True:
        ranks = F.sort_array(F.collect_list("place")).alias("places")
        item_ranks = materialize(
            _probe_top_items(probes, items, depth).groupBy("item_id").agg(ranks),
            "listed",
        )
        depths = sorted(
            item_ranks.select(F.explode(leave_one_out_ranks)).toArrow()[0].to_pylist()
        )
        required_depth = max([k, *depths[: math.ceil(required_recall * len(depths))]])
        if required_depth <= depth:
            candidates = item_ranks.filter(F.col("places")[0] <= required_depth).select(
                "item_id"
            )
            return find_exact_matches(
                queries, items.join(candidates, "item_id", "left_semi"), k
            )
        depth *= 4


def _probe_top_items(probes: pa.Table, items: DataFrame, depth: int) -> DataFrame:
    """Return each probe's top items with their ``place``, sending probes to each item partition."""
    query_ids = probes["query_id"].to_numpy()
    vectors = to_matrix(probes["vec"])

    def search(batches):
        for chunk in (
            batched(filter(len, batches), BATCHES_PER_BLOCK) if len(query_ids) else ()
        ):
            matches = ItemBlock(pa.Table.from_batches(chunk)).best(vectors, depth)
            match_query_ids = pa.array(query_ids).take(matches.value_parent_indices())
            match_batch = pa.RecordBatch.from_struct_array(matches.flatten())
            yield match_batch.append_column("query_id", match_query_ids)

    partitioned = repartition_by_size(
        items.select("item_id", "vec"), "item_id", QUERY_BYTES_PER_TASK
    )
    scored = partitioned.mapInArrow(search, "item_id long, score double, query_id long")
    return top_n_per_group(scored, ["query_id"], [F.desc("score"), "item_id"], depth)
