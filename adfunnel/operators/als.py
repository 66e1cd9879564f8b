"""Train latent factor models with alternating least squares (ALS).

Explicit feedback uses the weighted regularization of Zhou et al. (2008), and implicit feedback
the confidence weights of Hu, Koren and Volinsky (2008). MLlib's estimator doesn't suit this data:
it only supports 32-bit ids, can't warm-start or resume, and collects all ratings of an item in
one task, which causes skew because most users rate the popular categories. Here each task
pre-aggregates ratings into fixed-size normal equations, and only those are shuffled by item.
"""

import dataclasses
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.domain import DEFAULT_SEED
from adfunnel.kernels.arrays import to_list_array, to_matrix
from adfunnel.kernels.least_squares import (
    PARTIAL_SCHEMA,
    ALSSweep,
    sum_partials,
    pack,
    packed_size,
    build_rating_equations,
    solve,
    to_partials_batch,
    unpack,
)
from adfunnel.operators.factors import N_FACTORS, FactorModel
from adfunnel.operators.matrices import sum_over_batches
from adfunnel.operators.skew import SALT, Salting, null_safe_join, lookup_join
from adfunnel.session import BroadcastValue, shuffle_partitions
from adfunnel.sizes import collect_within_limit
from adfunnel.sources.scratch import cached, checkpoint, materialize
from adfunnel.sources.versioned import VersionedTable

CHECKPOINT_INTERVAL = 5

# Broadcast the item vectors if the normal equations of all items fit in this many doubles per
# task (32 MB). With ten factors that is about 65,000 items, whose vectors take 5 MB.
MAX_TASK_VALUES = 2**22
# Otherwise, split ratings into blocks of about BLOCK_RATINGS, with up to PART_RATINGS per id.
BLOCK_RATINGS = 250_000
PART_RATINGS = 25_000

OPPOSITE_KEY = {"user_id": "item_id", "item_id": "user_id"}


@dataclasses.dataclass(frozen=True)
class FitSettings:
    """ALS settings. ``penalty`` applies per rating; ``implicit`` treats ratings as confidence."""

    n_factors: int = N_FACTORS
    penalty: float = 0.1
    iterations: int = 10
    implicit: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if min(self.n_factors, self.penalty, self.iterations) <= 0:
            raise ValueError("n_factors, penalty and iterations must be positive")


class FactorTrainer:
    """Prepares (user_id, item_id, rating) rows once for repeated fits of up to ``max_factors``.

    Ids must be non-null and (user_id, item_id) must be unique. The ratings are scanned more than
    once, so they should come from a materialized table. Iterations never shuffle ratings: with
    few items, ratings are grouped into one list per user (bounded by the item count) and the item
    vectors are broadcast. Otherwise, vectors are shuffled to the ``RatingBlocks`` that need them.
    """

    def __init__(
        self,
        ratings: DataFrame,
        max_factors: int = N_FACTORS,
        max_task_values: int = MAX_TASK_VALUES,
    ):
        self.spark = ratings.sparkSession
        self.max_factors = max_factors
        items = ratings.select("item_id").distinct()
        collected_items = collect_within_limit(
            items, max_task_values // packed_size(max_factors)
        )
        if collected_items is None:
            self.ratings = ratings.select("user_id", "item_id", "rating")
            self.items = self.ratings.select("item_id").distinct()
            self._blocks = [RatingBlocks.of(self.ratings, key) for key in OPPOSITE_KEY]
        else:
            list_aggs = [
                F.collect_list(name).alias(name) for name in ("item_id", "rating")
            ]
            by_user = ratings.repartition("user_id").groupBy("user_id").agg(*list_aggs)
            self._by_user = checkpoint(by_user)
            exploded_ratings = F.inline(F.arrays_zip("item_id", "rating"))
            self.ratings = self._by_user.select("user_id", exploded_ratings)
            self.items = self.spark.createDataFrame(collected_items)
            self._blocks = None

    def fit(
        self,
        settings: FitSettings,
        start: DataFrame | None = None,
        checkpoint_dir: str | None = None,
    ) -> FactorModel:
        """Fit a model. Each iteration solves for all user vectors, then all item vectors.

        ``start`` provides (item_id, vec) rows for a warm start; missing items start at zero.
        Without it, items are randomly initialized from the seed. Item vectors are saved to
        ``checkpoint_dir`` every five iterations, and a later fit with the same settings and
        inputs resumes from that checkpoint.
        """
        if settings.n_factors > self.max_factors:
            raise ValueError(
                f"the ratings were prepared for {self.max_factors} factors at most"
            )
        items = self._first_vectors(settings, start)
        completed = 0
        checkpoints = (
            VersionedTable(self.spark, checkpoint_dir) if checkpoint_dir else None
        )
        if checkpoints:
            checksums = [
                _checksum(rows) for rows in (self.ratings, start) if rows is not None
            ]
            fingerprint = dataclasses.asdict(settings) | {"inputs": checksums}
            metadata = checkpoints.manifest().info
            if metadata.get("problem") == fingerprint:
                items = checkpoints.read()
                completed = metadata["iterations_done"]

        with self._iteration() as iterate:
            while settings.iterations - completed > CHECKPOINT_INTERVAL:
                items = iterate(items, settings, CHECKPOINT_INTERVAL).items
                completed += CHECKPOINT_INTERVAL
                if checkpoints:
                    checkpoints.replace(
                        items,
                        info={"problem": fingerprint, "iterations_done": completed},
                    )
            return iterate(items, settings, settings.iterations - completed)

    @contextmanager
    def _iteration(
        self,
    ) -> Iterator[Callable[[DataFrame, FitSettings, int], FactorModel]]:
        """Yield a function that runs broadcast or blocked iterations from given item vectors."""
        if self._blocks is None:
            yield self._iterate_with_broadcast
        else:
            with self._blocks[0].in_place() as by_user, self._blocks[
                1
            ].in_place() as by_item:
                yield partial(_iterate_in_blocks, by_user, by_item)

    def _first_vectors(
        self, settings: FitSettings, start: DataFrame | None
    ) -> DataFrame:
        if start is not None:
            joined = self.items.join(start.select("item_id", "vec"), "item_id", "left")
            zeros = F.array_repeat(F.lit(0.0), settings.n_factors)
            return joined.withColumn(
                "vec", F.coalesce(F.col("vec").cast("array<double>"), zeros)
            )
        seed = F.lit(settings.seed)
        indices = F.sequence(F.lit(1), F.lit(settings.n_factors))
        scale = 2.0**-63 / settings.n_factors**0.5
        random_vec = F.transform(
            indices, lambda index: F.xxhash64(seed, "item_id", index) * scale
        )
        return self.items.withColumn("vec", random_vec)

    def _iterate_with_broadcast(
        self, items: DataFrame, settings: FitSettings, iterations: int
    ) -> FactorModel:
        table, sweep = items.toArrow(), None
        for _ in range(iterations):
            if sweep:
                sweep.release()
            sweep = BroadcastValue(
                self.spark, ALSSweep(table, settings.penalty, settings.implicit)
            )
            table = _sweep(self._by_user, sweep.load, settings.n_factors).toArrow()
        load_last_sweep = sweep.load
        users = self._by_user.mapInArrow(
            lambda batches: load_last_sweep().user_rows(batches),
            _side_schema("user_id"),
        )
        return FactorModel(users, self.spark.createDataFrame(table), settings.n_factors)


@dataclasses.dataclass(frozen=True)
class RatingBlocks:
    """Ratings partitioned into blocks by ``key``; ``routes`` maps opposite-side ids to blocks.

    The ratings of a hot key are split across several blocks and flagged with ``in_parts``.
    """

    key: str
    ratings: DataFrame
    routes: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, key: str) -> "RatingBlocks":
        spark = ratings.sparkSession
        other_key = OPPOSITE_KEY[key]
        n_blocks = max(
            shuffle_partitions(spark), math.ceil(ratings.count() / BLOCK_RATINGS)
        )
        sizes = ratings.groupBy(key).agg(
            F.ceil(F.count("*") / PART_RATINGS).alias("n_parts")
        )
        joined = null_safe_join(
            ratings, materialize(sizes.filter("n_parts > 1"), "popular"), [key], "left"
        )
        block = F.pmod(
            F.xxhash64(key, F.pmod(F.xxhash64(other_key), "n_parts")), F.lit(n_blocks)
        )
        is_split = F.col("n_parts").isNotNull().alias("in_parts")
        rows = joined.select(block.alias("block"), key, other_key, "rating", is_split)
        blocked = materialize(rows, "rating-blocks")
        return cls(
            key,
            blocked,
            materialize(blocked.select(other_key, "block").distinct(), "routes"),
        )

    @contextmanager
    def in_place(self) -> Iterator["RatingBlocks"]:
        """Yield the blocks repartitioned, sorted and cached. Lost partitions are recomputed."""
        n_partitions = shuffle_partitions(self.ratings.sparkSession)
        partitioned = self.ratings.repartition(
            n_partitions, "block"
        ).sortWithinPartitions("block", self.key)
        with cached(partitioned):
            yield dataclasses.replace(self, ratings=partitioned)

    def meet(
        self, fixed_factors: DataFrame, settings: FitSettings, gram: np.ndarray | float
    ) -> DataFrame:
        """Cogroup blocks with fixed factors; return each id's ``vec`` or partial ``equations``."""
        key, other_key = self.key, OPPOSITE_KEY[self.key]
        penalty = settings.penalty
        implicit = settings.implicit

        def solve_block(ratings: pa.Table, vectors: pa.Table) -> pa.Table:
            ratings = ratings.sort_by(key)
            ids, starts, lengths = np.unique(
                ratings[key], return_index=True, return_counts=True
            )
            indices = pc.index_in(
                ratings[other_key], vectors[other_key].combine_chunks()
            ).to_numpy()
            values = ratings["rating"].to_numpy()
            matrix = to_matrix(vectors["vec"])
            equations = build_rating_equations(
                lengths, values, indices, matrix, penalty, implicit
            )
            is_split = ratings["in_parts"].to_numpy()[starts]
            vec = to_list_array(solve(equations[~is_split], gram))
            solved = pa.table(
                {"id": ids[~is_split], "n_ratings": lengths[~is_split], "vec": vec}
            )
            partials = pa.table(
                to_partials_batch(
                    ids[is_split], lengths[is_split], pack(equations[is_split])
                )
            )
            return pa.concat_tables([partials, solved], promote_options="default")

        routed = null_safe_join(
            self.routes, fixed_factors.select(other_key, "vec"), [other_key]
        )
        cogrouped = self.ratings.groupBy("block").cogroup(routed.groupBy("block"))
        return cogrouped.applyInArrow(
            solve_block, f"{PARTIAL_SCHEMA}, vec array<double>"
        )

    def solve(self, fixed_factors: DataFrame, settings: FitSettings) -> DataFrame:
        """Solve for each id's vector, given all vectors of the opposite side."""
        width = settings.n_factors
        gram = _gram_matrix(fixed_factors, width) if settings.implicit else 0.0
        results = materialize(self.meet(fixed_factors, settings, gram), "vectors")
        hot_key_factors = _solve_partials(
            results.filter("vec IS NULL").drop("vec"), self.key, width, gram
        )
        unsplit_factors = results.filter("vec IS NOT NULL").select(
            "id", "n_ratings", "vec"
        )
        return materialize(hot_key_factors, "vectors").union(unsplit_factors)


def _iterate_in_blocks(
    by_user: RatingBlocks,
    by_item: RatingBlocks,
    items: DataFrame,
    settings: FitSettings,
    iterations: int,
) -> FactorModel:
    for _ in range(iterations):
        users = by_user.solve(items, settings)
        items = by_item.solve(users, settings)
    return FactorModel(users, items, settings.n_factors)


def _checksum(rows: DataFrame) -> int | None:
    """Compute an order-independent checksum of the rows."""
    return rows.agg(F.bit_xor(F.xxhash64(*rows.columns))).first()[0]


def _sweep(
    ratings_by_user: DataFrame, sweep: Callable[[], ALSSweep], width: int
) -> DataFrame:
    """Run one ALS iteration (users, then items) and return the updated item vectors."""
    partials = ratings_by_user.mapInArrow(
        lambda batches: sweep().item_parts(batches), PARTIAL_SCHEMA
    )
    return _solve_partials(partials, "item_id", width)


def solve_side(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, settings: FitSettings
) -> DataFrame:
    """Solve for one vector per ``key`` (user_id or item_id), holding the opposite side fixed.

    Ratings with no match in ``fixed_factors`` are dropped. Either side can be any size.
    """
    penalty = settings.penalty
    implicit = settings.implicit
    width = settings.n_factors
    other_key = OPPOSITE_KEY[key]

    def build_partials(batches):
        for batch in filter(len, batches):
            ids, lengths = np.unique(batch[key].to_numpy(), return_counts=True)
            values = batch["rating"].to_numpy()
            vectors = to_matrix(batch["vec"])
            indices = np.arange(len(batch))
            equations = build_rating_equations(
                lengths, values, indices, vectors, penalty, implicit
            )
            yield to_partials_batch(ids, lengths, pack(equations))

    joined = lookup_join(ratings, fixed_factors.select(other_key, "vec"), other_key)
    # Equations are larger than vectors, so shuffle the ratings by key before aggregating them.
    partitioned = Salting.of(ratings, [key]).scatter(joined).repartition(key, SALT)
    sorted_ratings = partitioned.sortWithinPartitions(key).select(key, "rating", "vec")
    # With implicit feedback, every opposite-side vector contributes once, rated or not.
    gram = _gram_matrix(fixed_factors, width) if implicit else 0.0
    return _solve_partials(
        sorted_ratings.mapInArrow(build_partials, PARTIAL_SCHEMA), key, width, gram
    )


def _solve_partials(
    partials: DataFrame, key: str, width: int, gram: np.ndarray | float = 0.0
) -> DataFrame:
    """Sum each id's partial normal equations and solve them."""

    def solve_totals(batches):
        for totals in filter(len, sum_partials(batches)):
            vec = to_list_array(
                solve(unpack(to_matrix(totals["equations"]), width), gram)
            )
            yield pa.record_batch(
                {key: totals["id"], "n_ratings": totals["n_ratings"], "vec": vec}
            )

    sorted_partials = partials.repartition("id").sortWithinPartitions("id")
    return sorted_partials.mapInArrow(solve_totals, _side_schema(key))


def _side_schema(key: str) -> str:
    return f"{key} long, n_ratings long, vec array<double>"


def _gram_matrix(factors: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of v v' over all factor vectors."""

    def compute_batch_gram(batch):
        vectors = to_matrix(batch["vec"])
        return vectors.T @ vectors

    return sum_over_batches(factors.select("vec"), compute_batch_gram, (width, width))
