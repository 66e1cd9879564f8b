"""Batched solver for small least-squares problems.

Each problem is stored as its normal equations: the augmented matrix [sum of w v v' | sum of t v]
over the vectors v, weights w and targets t of its rows. Its size is independent of the row count,
and partial equations can be summed to get those of the full problem.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.kernels.arrays import to_list_array, to_matrix

# Schema of the partial aggregates that tasks return to Spark.
PARTIAL_SCHEMA = "id long, n_ratings long, equations array<double>"
PARTIALS_PER_BATCH = 10_000


def build_normal_equations(
    vectors: np.ndarray, targets: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Build the normal equations for one problem, or a stack of problems with equal row counts."""
    weighted = vectors if weights is None else vectors * weights[..., None]
    return vectors.mT @ np.concatenate([weighted, targets[..., None]], axis=-1)


def build_rating_equations(
    lengths: np.ndarray,
    ratings: np.ndarray,
    vector_idx: np.ndarray,
    vectors: np.ndarray,
    penalty: float,
    implicit: bool,
) -> np.ndarray:
    """Build regularized normal equations for contiguous rating groups of the given ``lengths``.

    Rating i corresponds to ``vectors[vector_idx[i]]``. With implicit feedback, 1 + rating is the
    confidence that the target is 1, and only positive ratings count toward regularization.
    """
    n_factors = vectors.shape[1]
    starts = lengths.cumsum() - lengths
    equations = np.empty((len(lengths), n_factors, n_factors + 1))
    for length in np.unique(lengths):
        groups = np.flatnonzero(lengths == length)
        rows = starts[groups, None] + np.arange(length)
        stack = vectors.take(vector_idx[rows], axis=0)
        values = ratings[rows]
        if implicit:
            equations[groups] = build_normal_equations(
                stack, (1 + values) * (values > 0), values
            )
        else:
            equations[groups] = build_normal_equations(stack, values)
    penalty_scale = np.add.reduceat(ratings > 0, starts) if implicit else lengths
    equations[:, range(n_factors), range(n_factors)] += penalty * penalty_scale[:, None]
    return equations


def solve(equations: np.ndarray, gram: np.ndarray | float = 0.0) -> np.ndarray:
    """Solve each system after adding the shared ``gram`` term to its coefficient matrix."""
    lhs = equations[:, :, :-1] + gram
    rhs = equations[:, :, -1:]
    # A zero right-hand side has a zero solution, but its matrix may be singular: use the identity.
    lhs[~rhs.any(axis=(1, 2))] = np.eye(lhs.shape[1])
    return np.linalg.solve(lhs, rhs)[:, :, 0]


def packed_size(n_unknowns: int) -> int:
    """Return the packed length of a system with ``n_unknowns`` unknowns."""
    return n_unknowns * (n_unknowns + 3) // 2


def pack(equations: np.ndarray) -> np.ndarray:
    """Pack each system into one row, omitting the lower triangle of its symmetric matrix."""
    rows, columns = np.triu_indices(equations.shape[1], m=equations.shape[2])
    return equations[:, rows, columns]


def unpack(packed: np.ndarray, n_unknowns: int) -> np.ndarray:
    """Restore the full normal equations from the output of ``pack``."""
    packed_idx = np.zeros((n_unknowns + 1, n_unknowns + 1), int)
    packed_idx[np.triu_indices(n_unknowns, m=n_unknowns + 1)] = np.arange(
        packed_size(n_unknowns)
    )
    return packed[:, np.maximum(packed_idx, packed_idx.T)[:n_unknowns]]


def to_partials_batch(
    ids: np.ndarray, n_ratings: np.ndarray, packed: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": ids, "n_ratings": n_ratings, "equations": to_list_array(packed)}
    )


def sum_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum partial aggregates by id. Input must be sorted by id; an id may span multiple batches."""
    pending = []
    for batch in filter(len, batches):
        partials = pa.concat_batches([*pending, batch])
        ids, starts = np.unique(partials["id"].to_numpy(), return_index=True)
        n_ratings = np.add.reduceat(partials["n_ratings"].to_numpy(), starts)
        totals = to_partials_batch(
            ids, n_ratings, np.add.reduceat(to_matrix(partials["equations"]), starts)
        )
        pending = [totals[-1:].cast(batch.schema)]
        yield totals[:-1]
    yield from pending


class ALSSweep:
    """Runs one ALS iteration on a partition, given the ``item_id`` and ``vec`` of all items.

    Batches have one row per user, with ``item_id`` and ``rating`` as parallel lists. After solving
    for the user factors, a task already has the ratings it needs to build the item equations.
    """

    def __init__(self, items: pa.Table, penalty: float, implicit: bool):
        self.ids = items["item_id"].to_numpy()
        self.vectors = to_matrix(items["vec"])
        self.penalty, self.implicit = penalty, implicit

    def user_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each user's optimal factors with the item factors held fixed."""
        for batch in filter(len, batches):
            factors, lengths, _, _ = self._solve_users(batch)
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "n_ratings": lengths,
                    "vec": to_list_array(factors),
                }
            )

    def item_parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield at most one partial aggregate per item, summed over the partition's users."""
        n_items, n_factors = self.vectors.shape
        totals = np.zeros((n_items, packed_size(n_factors)))
        n_ratings = np.zeros(n_items, np.int64)
        for batch in filter(len, batches):
            factors, lengths, item_idx, ratings = self._solve_users(batch)
            counts = np.bincount(item_idx, minlength=n_items)
            order = np.argsort(item_idx)
            user_idx = np.arange(len(factors)).repeat(lengths)[order]
            rated = counts > 0
            totals[rated] += pack(
                self._equations(counts[rated], ratings[order], user_idx, factors)
            )
            n_ratings += counts
            if self.implicit:
                totals += pack(
                    build_normal_equations(factors, np.zeros(len(factors)))[None]
                )
        updated_idx = np.flatnonzero((n_ratings > 0) | self.implicit)
        for start in range(0, len(updated_idx), PARTIALS_PER_BATCH):
            batch_idx = updated_idx[start : start + PARTIALS_PER_BATCH]
            yield to_partials_batch(
                self.ids[batch_idx], n_ratings[batch_idx], totals[batch_idx]
            )

    def _solve_users(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each user's factors and rating count, and each rating's item index and value."""
        lengths = batch["rating"].value_lengths().to_numpy().astype(np.int64)
        ratings = batch["rating"].flatten().to_numpy()
        item_idx = pc.index_in(
            batch["item_id"].flatten(), pa.array(self.ids)
        ).to_numpy()
        # With implicit feedback, every item has a baseline confidence of 1, even if unrated.
        gram = self.vectors.T @ self.vectors if self.implicit else 0.0
        factors = solve(self._equations(lengths, ratings, item_idx, self.vectors), gram)
        return factors, lengths, item_idx, ratings

    def _equations(self, *arrays: np.ndarray) -> np.ndarray:
        return build_rating_equations(*arrays, self.penalty, self.implicit)
