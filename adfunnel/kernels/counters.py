"""Find the heavy hitters of a stream in bounded memory (Misra and Gries, 1982)."""

import numpy as np

Counters = tuple[np.ndarray, np.ndarray]


def empty_counters() -> Counters:
    return np.empty(0, np.int64), np.empty(0, np.int64)


def count_frequent(counters: Counters, values: np.ndarray, capacity: int) -> Counters:
    """Add values to the (values, counts) sketch, keeping at most ``capacity`` counters."""
    distinct, inverse = np.unique(
        np.concatenate([counters[0], values]), return_inverse=True
    )
    counts = np.bincount(inverse, np.concatenate([counters[1], np.ones(len(values))]))
    if len(counts) > capacity:
        counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
    return distinct[counts > 0], counts[counts > 0].astype(np.int64)
