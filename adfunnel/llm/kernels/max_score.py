"""MaxScore (Turtle and Flood, 1995) over the inverted index of one shard."""

import numpy as np
import pyarrow as pa

from adfunnel.llm.kernels.ragged import list_lengths, parent_indices

# A small first segment gives each query a threshold before the larger segments are searched.
FIRST_SEGMENT_SIZE = 1024
SEGMENT_SIZE = 16384
NO_THRESHOLD = np.iinfo(np.int64).min
MAX_SCORE = 2.0**62


class Segment:
    """An inverted index over a batch of documents, with each term's minimum and maximum weight."""

    def __init__(self, documents: pa.Table):
        self.ids = documents["id"].to_numpy()
        term_lists = documents["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        term_order = np.argsort(terms, kind="stable")
        self.rows = parent_indices(list_lengths(term_lists))[term_order]
        self.weights = (
            documents["weights"].combine_chunks().flatten().to_numpy()[term_order]
        )
        self.terms, self.starts = np.unique(terms[term_order], return_index=True)
        self.ends = np.append(self.starts[1:], len(terms))
        self.least = np.minimum.reduceat(self.weights, self.starts)
        self.greatest = np.maximum.reduceat(self.weights, self.starts)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of documents that score at least ``threshold``."""
        term_indices, weights, bounds = self._by_bound(terms, weights)
        # cumulative_bounds[i] is the maximum contribution of the i lowest-bound terms. While it is
        # below the threshold they are non-essential: a document with no other term can't qualify.
        cumulative_bounds = np.concatenate([[0], np.cumsum(bounds)])
        n_nonessential = int(np.searchsorted(cumulative_bounds[1:], threshold))

        scores = np.zeros(len(self.ids), np.int64)
        for term_idx, weight in zip(
            term_indices[n_nonessential:], weights[n_nonessential:], strict=True
        ):
            rows, doc_weights = self._postings(term_idx)
            np.add.at(scores, rows, weight * doc_weights)
        candidates = np.flatnonzero(
            scores + cumulative_bounds[n_nonessential] >= threshold
        )
        scores = scores[candidates]

        for i in reversed(range(n_nonessential)):
            if not len(candidates):
                break
            scores += weights[i] * self._probe(term_indices[i], candidates)
            competitive = np.flatnonzero(scores >= threshold - cumulative_bounds[i])
            candidates = candidates[competitive]
            scores = scores[competitive]
        return self.ids[candidates], scores

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query's term indices, weights and score upper bounds, by ascending bound."""
        term_indices = np.searchsorted(self.terms, terms)
        is_indexed = term_indices < np.searchsorted(self.terms, terms, "right")
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        extremes = np.stack([self.least[term_indices], self.greatest[term_indices]])
        if np.abs(extremes * weights.astype(float)).max(axis=0).sum() >= MAX_SCORE:
            raise OverflowError("the weights are too large for 64-bit scores")
        bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(bounds)
        return term_indices[order], weights[order], bounds[order]

    def _postings(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.starts[term_idx], self.ends[term_idx])
        return self.rows[span], self.weights[span]

    def _probe(self, term_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Look up the candidates' weights in one posting list, returning 0 for missing rows."""
        rows, doc_weights = self._postings(term_idx)
        positions = rows[:-1].searchsorted(candidates)
        return doc_weights[positions] * (rows[positions] == candidates)


def search_shard(
    queries: pa.Table, documents: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` documents in a shard, pruning on the k-th best score so far."""
    boundaries = [
        0,
        *range(FIRST_SEGMENT_SIZE, len(documents), SEGMENT_SIZE),
        len(documents),
    ]
    segments = [
        Segment(documents[a:b])
        for a, b in zip(boundaries, boundaries[1:], strict=False)
        if a < b
    ]
    results = [np.empty((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        queries["id"].to_numpy(), queries["terms"], queries["weights"], strict=True
    ):
        query = terms.values.to_numpy(), weights.values.to_numpy()
        top_k = np.empty((2, 0), np.int64)
        threshold = NO_THRESHOLD
        for segment in segments:
            top_k = np.hstack([top_k, segment.search(*query, threshold)])
            if skip_own_id:
                top_k = top_k[:, top_k[0] != query_id]
            top_k = top_k[:, np.lexsort((top_k[0], -top_k[1]))[:k]]
            if top_k.shape[1] == k:
                threshold = top_k[1, -1]
        results.append(np.vstack([np.full(top_k.shape[1], query_id), top_k]))
    columns = np.ascontiguousarray(np.hstack(results))
    return pa.table(list(columns), names=["query_id", "id", "score"])
