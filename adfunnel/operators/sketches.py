"""Sketch-based aggregations of the behaviour log that keep shuffles small at any input size."""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.domain import ACTIONS, ItemKind
from adfunnel.functions.numbers import all_not_null, total
from adfunnel.kernels.counters import count_frequent, empty_counters
from adfunnel.operators.skew import lookup_join
from adfunnel.sources.scratch import materialize

# HyperLogLog sketches use 2^13 registers, for a standard error of about 1.2%.
SKETCH_BITS = 13


def estimate_item_reach(behavior_log: DataFrame, kind: ItemKind) -> DataFrame:
    """Compute the exact ``n_actions`` and approximate distinct ``n_users`` per item and action.

    The row with btag 'all' uses the union of the four per-action sketches.
    """
    action_aggs = []
    for action in ACTIONS:
        user_id = F.when(F.col("btag") == action, F.col("user_id"))
        sketch = F.hll_sketch_agg(user_id, SKETCH_BITS).alias("users")
        action_aggs.append(F.struct(F.count(user_id).alias("n"), sketch).alias(action))
    total_reach = F.struct(
        total([F.col(action).n for action in ACTIONS]).alias("n"),
        reduce(F.hll_union, [F.col(action).users for action in ACTIONS]).alias("users"),
    )
    return (
        behavior_log.filter(all_not_null(kind.id_column))
        .groupBy(F.col(kind.id_column).alias("item_id"))
        .agg(*action_aggs)
        .unpivot("item_id", [*ACTIONS, total_reach.alias("all")], "btag", "reach")
        .filter("reach.n > 0")
        .select(
            F.lit(kind.name).alias("kind"),
            "item_id",
            "btag",
            F.col("reach.n").alias("n_actions"),
            F.least(F.hll_sketch_estimate("reach.users"), "reach.n").alias("n_users"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Mapping[str, str], share: float, error: float
) -> DataFrame:
    """Find the ids that account for at least ``share`` of a column's non-null rows, in one pass.

    ``columns`` maps a ``kind`` to its id column. Each partition keeps Misra-Gries counters, whose
    sum undercounts an id by at most ``error`` times the row count, regardless of row order. There
    are no false negatives, and no id with a share below ``share - error`` is returned.
    """
    kinds, capacity = list(columns), round(1 / error)

    def sketch_partition(batches):
        counters = dict.fromkeys(kinds, empty_counters())
        totals = dict.fromkeys(kinds, 0)
        for batch in batches:
            for kind in kinds:
                ids = batch[kind].drop_null().to_numpy()
                counters[kind] = count_frequent(counters[kind], ids, capacity)
                totals[kind] += len(ids)
        # Emit the partition's non-null row count as a sentinel row with a null id.
        for kind, (ids, counts) in counters.items():
            entity_ids = pa.array([*ids.tolist(), None], pa.int64())
            n_rows = np.append(counts, totals[kind])
            yield pa.record_batch(
                {"kind": [kind] * len(n_rows), "id": entity_ids, "n": n_rows}
            )

    ids = df.select([F.col(column).alias(kind) for kind, column in columns.items()])
    partial_counts = ids.mapInArrow(sketch_partition, "kind string, id long, n long")
    merged_counts = materialize(
        partial_counts.groupBy("kind", "id").agg(F.sum("n").alias("n")), "counters"
    )
    totals = merged_counts.filter("id IS NULL").select(
        "kind", F.col("n").alias("n_total")
    )
    candidates = lookup_join(merged_counts.filter("id IS NOT NULL"), totals, "kind")
    heavy_hitters = candidates.filter(F.col("n") >= (share - error) * F.col("n_total"))
    return heavy_hitters.selectExpr(
        "kind", "id AS entity_id", "n AS n_actions", "n_total"
    )
