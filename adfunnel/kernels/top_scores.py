"""Top-k maximum inner product search over a bounded block of items."""

import numpy as np
import pyarrow as pa

from adfunnel.kernels.arrays import to_matrix

# Scores are computed in tiles sized to fit in the CPU cache.
TILE_QUERIES, TILE_ITEMS = 256, 1024


class ItemBlock:
    """A bounded set of items indexed for maximum inner product search.

    ``items`` must have ``item_id`` and ``vec``; any other columns pass through to the matches.
    """

    def __init__(self, items: pa.Table):
        items = items.sort_by("item_id")
        vectors = to_matrix(items["vec"])
        norms = np.linalg.norm(vectors, axis=1)
        # Sort by descending norm so a search can stop once no remaining item can reach the top k.
        self.place_by_id = np.argsort(-norms, kind="stable")
        self.vectors, self.norms = vectors[self.place_by_id], norms[self.place_by_id]
        self.details = items.drop_columns("vec").take(self.place_by_id).combine_chunks()
        self.ids = self.details["item_id"].to_numpy()
        _, duplicate_group = np.unique(vectors, axis=0, return_inverse=True)
        self.place_among_copies = _rank_within_groups(duplicate_group.ravel())[
            self.place_by_id
        ]
        self.sorted_ids, self.position_of = (
            items["item_id"].to_numpy(),
            self.place_by_id.argsort(),
        )

    def best(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: pa.ListArray | None = None,
        decimals: int | None = None,
    ) -> pa.ListArray:
        """Return each query's top k items and their ``score``, by descending score, then by id.

        ``excluded_ids`` lists the ids to skip for each query; they must be in this block. If
        ``decimals`` is set, scores are compared after rounding.
        """
        results = []
        for start in range(0, len(queries), TILE_QUERIES):
            tile = queries[start : start + TILE_QUERIES]
            excluded = self._positions(
                None if excluded_ids is None else excluded_ids.slice(start, len(tile))
            )
            rows, cols = self._contenders(
                tile, k, excluded, 10.0**-decimals if decimals else 0.0
            )
            results.append(self._matches(tile, rows, cols, k, decimals))
        return pa.concat_arrays(results)

    def locate(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions of the given ids, which must be in this block."""
        return self.position_of[np.searchsorted(self.sorted_ids, ids)]

    def _matches(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        cols: np.ndarray,
        k: int,
        decimals: int | None,
    ) -> pa.ListArray:
        """Score the candidate (query, position) pairs and return one top-k list per query."""
        # Unlike a matrix product, this gives identical vectors exactly equal scores.
        scores = (queries[rows] * self.vectors[cols]).sum(axis=1) + 0.0
        ranking_scores = scores if decimals is None else scores.round(decimals)
        order = np.lexsort((self.ids[cols], -ranking_scores, rows))
        order = order[_rank_within_groups(rows[order]) < k]
        fields = [
            column.combine_chunks() for column in self.details.take(cols[order]).columns
        ]
        names = [*self.details.column_names, "score"]
        records = pa.StructArray.from_arrays([*fields, pa.array(scores[order])], names)
        offsets = np.searchsorted(rows[order], np.arange(len(queries) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, records)

    def _positions(
        self, id_lists: pa.ListArray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and block position of every listed id."""
        if id_lists is None:
            return np.empty(0, int), np.empty(0, int)
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return np.arange(len(id_lists)).repeat(lengths), self.locate(
            id_lists.flatten().to_numpy()
        )

    def _contenders(
        self,
        queries: np.ndarray,
        k: int,
        excluded: tuple[np.ndarray, np.ndarray],
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, position) pairs guaranteed to include each query's top k.

        ``top_k`` holds each query's k highest scores so far, with the minimum first. A query is
        pruned once its norm times the next item's norm falls below that minimum. Pairs within
        ``margin`` of the minimum are also kept, so rounding error never breaks a tie.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        margin = 1e-12 * query_norms * self.norms[0] + tolerance
        # Among items guaranteed to tie, only those with the smallest ids can reach the top k.
        max_ties = k + np.bincount(excluded[0], minlength=len(queries))
        top_k = np.full((len(queries), k), np.finfo(float).min / 2)
        candidates = []
        for start in range(0, len(self.ids), TILE_ITEMS):
            active = np.flatnonzero(
                query_norms * self.norms[start] >= top_k[:, 0] - margin
            )
            if not active.size:
                break
            scores = queries[active] @ self.vectors[start : start + TILE_ITEMS].T
            mask = (excluded[1] // TILE_ITEMS == start // TILE_ITEMS) & np.isin(
                excluded[0], active
            )
            scores[
                np.searchsorted(active, excluded[0][mask]), excluded[1][mask] - start
            ] = -np.inf
            has_candidates = scores.max(axis=1) >= (top_k[:, 0] - margin)[active]
            active = active[has_candidates]
            scores = scores[has_candidates]
            top_k[active] = np.partition(
                np.hstack([top_k[active], scores]), -k, axis=1
            )[:, -k:]
            rows, cols = np.nonzero(scores >= (top_k[:, 0] - margin)[active, None])
            rows, cols = active[rows], cols + start
            tie_rank = np.where(
                query_norms[rows] == 0,
                self.place_by_id[cols],
                self.place_among_copies[cols],
            )
            candidates.append(np.stack([rows, cols])[:, tie_rank < max_ties[rows]])
        rows, cols = np.hstack(candidates)
        return rows, cols


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), int)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks
