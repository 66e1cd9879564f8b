"""Helpers for ragged arrays, stored as a flat array of values plus row lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    sums = np.zeros(len(lengths), np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=np.int64
    )
    return sums


def take_rows(lists: pa.ListArray, rows: np.ndarray) -> pa.ListArray:
    """Compute ``lists.take(rows)`` for numeric lists without nulls; much faster on short lists."""
    offsets = lists.offsets.to_numpy()
    starts = offsets.take(rows)
    lengths = offsets[1:].take(rows) - starts
    indices = np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
    indices += np.arange(len(indices))
    return build_list_array(lists.values.to_numpy().take(indices), lengths)


def concat_rows(lists: pa.ListArray, group_lengths: np.ndarray) -> pa.ListArray:
    """Concatenate groups of consecutive lists."""
    return build_list_array(
        lists.flatten(), row_sums(list_lengths(lists), group_lengths)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. Oversized rows get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
