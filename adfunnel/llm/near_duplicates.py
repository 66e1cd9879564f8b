"""Near-duplicate detection with MinHash LSH, verifying every edge on the full shingle sets.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no more work.
2. Nodes whose signatures match on a band share a bucket.
3. Each node is compared with the hub (representative node) of each of its buckets. This connects
   a large group of near duplicates in linear time.
4. Bucket members still in different components are compared in tiles (pairs of blocks) of bounded
   size, so no bucket is capped and no edge depends on the choice of hubs. Buckets skewed by a
   common passage are first pruned of nodes with too many unique shingles to have a match.

Both comparison passes filter on signatures first, then fetch the texts of the remaining
candidates. A tile returns a spanning forest of its edges rather than every matching pair.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.llm.batches import map_texts
from adfunnel.llm.components import connected_components
from adfunnel.llm.kernels.minhash import ANY_BAND, BAND_BITS, MinHash, TileBatch
from adfunnel.llm.spans import sanitize_text
from adfunnel.operators.ordering import top_n_per_group
from adfunnel.operators.skew import null_safe_join
from adfunnel.session import shuffle_partitions
from adfunnel.sizes import disable_broadcast
from adfunnel.sources.scratch import materialize

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"
MEMBER_COLUMNS = ["bucket", "node", "component", "weight"]
ROW_KEY = ["id_hash", "text_hash"]
# A tile holds two blocks. A node's weight is its shingle count, with a minimum that limits a block
# to 2,048 rows.
BLOCK_SHINGLES = 1 << 20
MIN_WEIGHT = 512
# A bucket is large if it has more than this many blocks outside its largest component.
LARGE_BUCKET_BLOCKS = 4
MAX_BROADCAST_KEYS = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Shingles are n-grams of ``shingle_words`` words, split on ASCII whitespace with A-Z lowercased;
    a shorter text yields one shingle. Two rows match if the Jaccard similarity of their shingle
    sets is at least ``percent``. ``component_id`` is the smallest id in the row's connected
    component, and ``kept`` is true if that is the row's own id.

    Null and blank texts have no shingles and match nothing. Rows with duplicate ids are each
    compared on their own text. ``component_id`` is null only if the component has no other id.
    """
    rows = _with_canonical_rows(docs, minhash, block_shingles)
    component_id = F.col("keeper.doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(component_id)
    group_cols = component_id.alias("component_id"), is_canonical.alias("kept")
    return rows.select("doc_id", "n_shingles", *group_cols)


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each near-duplicate group.

    See ``find_near_duplicate_groups`` for how groups are formed. Rows with the same id and text
    are deduplicated even if the text is blank.
    """
    rows = _with_canonical_rows(docs, minhash, block_shingles)
    canonical_keys = materialize(
        rows.filter(_dedup_priority() == F.col("keeper")).select(ROW_KEY), "keepers"
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_row_key())
    return (
        _deduplicate_by_key(keyed_docs)
        .join(canonical_keys, ROW_KEY, "semi")
        .select("doc.*")
    )


def _row_key() -> list[Column]:
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    return top_n_per_group(rows, ROW_KEY, ROW_KEY, 1).drop("place")


def _dedup_priority() -> Column:
    """Return the deduplication sort key. The row with the smallest value is kept."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _with_canonical_rows(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return each row's sketch, with the priority of its group's canonical row as ``keeper``."""
    sketch = map_texts(minhash.sketch, "text", SKETCH_SCHEMA).alias("sketch")
    sketches = docs.select("doc_id", *_row_key(), sketch).select(
        "doc_id", *ROW_KEY, "sketch.*"
    )
    rows = materialize(sketches, "sketches")
    distinct_sets = top_n_per_group(
        rows.filter("n_shingles > 0"), ["digest"], [_dedup_priority()], 1
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )

    members = _get_bucket_members(nodes, minhash)
    hub_components = connected_components(
        _links(_build_hub_tiles(members, block_shingles), nodes, docs, minhash)
    )
    unresolved = _get_unresolved_members(
        _relabel(members, "node", hub_components), block_shingles
    )
    in_large_bucket = F.col("n_outer") > LARGE_BUCKET_BLOCKS
    if not unresolved.filter(in_large_bucket).isEmpty():
        pruned = _prune_isolated_members(
            unresolved.filter(in_large_bucket), nodes, docs, minhash
        )
        remaining = unresolved.filter(~in_large_bucket).unionByName(pruned)
        unresolved = _get_unresolved_members(
            materialize(remaining.select(MEMBER_COLUMNS), "buckets"), block_shingles
        )
    merged_components = connected_components(
        _links(_build_bucket_tiles(unresolved), nodes, docs, minhash)
    )

    labelled = _relabel(
        _relabel(nodes, "node", hub_components), "component", merged_components
    )
    groups = materialize(
        labelled.select("digest", "component", _dedup_priority().alias("own")), "groups"
    )
    canonical_rows = groups.groupBy("component").agg(F.min("own").alias("keeper"))
    canonical_by_digest = null_safe_join(groups, canonical_rows, ["component"]).select(
        "digest", "keeper"
    )
    joined = null_safe_join(rows, canonical_by_digest, ["digest"], "left")
    return joined.withColumn("keeper", F.coalesce("keeper", _dedup_priority()))


def _relabel(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Set ``component`` to the component of the node in ``node_col``."""
    joined = null_safe_join(rows, components.toDF(node_col, "root"), [node_col], "left")
    return joined.withColumn("component", F.coalesce("root", node_col)).drop("root")


def _banded_key(band: Column, *key_cols: Column | str) -> Column:
    return F.shiftleft(F.xxhash64(*key_cols), BAND_BITS) + band


def _get_bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``hub``, ``node`` and ``weight`` for every non-hub member of each bucket.

    The hub is the bucket's first member in a global pseudo-random node order, so the buckets of a
    near-duplicate group usually share the same hub.
    """
    band_bytes = 2 * minhash.band_rows
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.n_bands - 1)))
    )
    band_signature = F.substring(
        "signature", F.col("band") * band_bytes + 1, band_bytes
    )
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
    entries = bands.select(
        _banded_key(F.col("band"), band_signature).alias("bucket"), "node", weight
    )
    buckets = entries.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node")).alias("hub"), F.count("*").alias("n")
    )
    members = null_safe_join(entries, buckets.filter("n > 1").drop("n"), ["bucket"])
    return materialize(members.filter("node != hub"), "buckets")


def _build_hub_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles pairing a hub (left) with a block of nodes sharing a bucket with it (right)."""
    hub_members = members.select("hub", "node", "weight").distinct()
    hubs = hub_members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    left = hubs.selectExpr(
        "hub", "hub AS node", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    right = null_safe_join(hub_members, hubs, ["hub"]).select(
        "hub", "node", _block_id("n_blocks").alias("block")
    )
    return left.unionByName(right).select(
        _banded_key(F.lit(ANY_BAND), "hub", "block").alias("tile"),
        "node",
        F.col("node").alias("component"),
        (F.col("node") == F.col("hub")).alias("left"),
        (F.col("node") != F.col("hub")).alias("right"),
    )


def _get_unresolved_members(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the members of buckets that contain more than one component.

    ``core`` is the bucket's largest component and needs ``n_core`` blocks; the other components
    need ``n_outer`` blocks in total.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("core"),
        F.ceil(F.max("weight") / block_shingles).alias("n_core"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("n_outer"),
    )
    unresolved = null_safe_join(
        members.select(MEMBER_COLUMNS), buckets.filter("n_outer > 0"), ["bucket"]
    )
    return materialize(unresolved, "unsettled")


def _prune_isolated_members(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members that share too few shingles with the other members to match any of them."""
    member_nodes = nodes.join(members, "node", "semi").select(
        "node", "n_shingles", *ROW_KEY
    )
    shingle = F.explode(map_texts(minhash.shingle_lists, "text", "array<bigint>"))
    shingles = _with_texts(member_nodes, docs).select(
        "node", "n_shingles", shingle.alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"),
        *[F.min(name).alias(name) for name in ("node", "n_shingles")],
    )
    unique_counts = shingle_counts.filter("n = 1").groupBy("node", "n_shingles").count()
    isolated_nodes = unique_counts.filter(
        100 * F.col("count") > (100 - minhash.percent) * F.col("n_shingles")
    )
    return members.join(isolated_nodes, "node", "anti")


def _build_bucket_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket with at least one node outside the core.

    Non-core nodes fill the first blocks and core nodes the rest. Each non-core block is paired
    with every block; core blocks are not paired with each other.
    """
    in_core = F.col("component") == F.col("core")
    n_outer = F.col("n_outer")
    block = F.when(in_core, n_outer + _block_id("n_core")).otherwise(
        _block_id("n_outer")
    )
    n_partners = F.when(in_core, n_outer).otherwise(n_outer + F.col("n_core"))
    with_blocks = unresolved.withColumn("block", block)
    replicated = with_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return replicated.select(
        _banded_key(F.col("bucket").bitwiseAND(ANY_BAND), "bucket", *block_pair).alias(
            "tile"
        ),
        "node",
        "component",
        (F.col("block") <= F.col("partner")).alias("left"),
        (F.col("block") >= F.col("partner")).alias("right"),
    )


def _block_id(n_blocks: str) -> Column:
    return F.pmod(F.hash("node"), F.col(n_blocks))


def _links(
    tiles: DataFrame, nodes: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components that have a near-duplicate pair in any tile."""
    with_signatures = null_safe_join(
        tiles, nodes.select("node", "n_shingles", "signature", *ROW_KEY), ["node"]
    )
    candidates = materialize(
        _map_tiles(with_signatures, minhash, TileBatch.screen, with_signatures.schema),
        "suspects",
    )
    return _map_tiles(
        _with_texts(candidates, docs), minhash, TileBatch.confirm, "src long, dst long"
    )


def _with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each row's ``text``.

    When few texts are needed, a broadcast semi join avoids shuffling the rest.
    """
    texts = docs.select(*_row_key(), sanitize_text("text").alias("text"))
    text_hashes = rows.select("text_hash").distinct()
    if text_hashes.count() <= MAX_BROADCAST_KEYS:
        texts = texts.join(F.broadcast(text_hashes), "text_hash", "semi")
    return rows.join(disable_broadcast(_deduplicate_by_key(texts)), ROW_KEY)


def _map_tiles(
    rows: DataFrame,
    minhash: MinHash,
    tile_fn: Callable[[TileBatch], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``tile_fn`` to batches of tiles.

    Most tiles are tiny, so the overhead of one call per tile would dominate.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _rebatch_by_tile(batches):
            yield from tile_fn(TileBatch(complete_tiles, minhash)).to_batches()

    n_partitions = shuffle_partitions(rows.sparkSession)
    sorted_rows = rows.repartition(n_partitions, "tile").sortWithinPartitions("tile")
    return sorted_rows.mapInArrow(process_partition, schema)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        keys = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)
