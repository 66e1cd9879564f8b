"""Shingling, MinHash signatures and pairwise comparison within tiles of LSH candidates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adfunnel.llm.kernels.hashing import hash_ngrams, hash_strings, mix64
from adfunnel.llm.kernels.ragged import (
    list_lengths,
    lengths_to_offsets,
    row_sums,
    slice_by_size,
    sorted_distinct,
)
from adfunnel.llm.kernels.words import split_words

# The low bits of a bucket or tile key hold its band index. ANY_BAND tiles consider all their pairs.
BAND_BITS = 8
ANY_BAND = (1 << BAND_BITS) - 1
# Probability that signature screening rejects a pair exactly at the similarity threshold.
SCREENING_FALSE_NEGATIVE_RATE = 1e-9
SHINGLES_PER_STEP = 256
SHINGLING_BYTES = 2 << 20
# Tiles with at least this many rows dictionary-encode shingles so comparisons are table lookups.
NUMBERED_TILE_ROWS = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for near-duplicate detection.

    Sets with Jaccard similarity s share no band with probability (1 - s**band_rows)**n_bands.
    With the defaults that is 3e-6 at 0.8, 7e-9 at 0.85 and 4e-13 at 0.9.
    """

    percent: int = 80
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.n_bands <= ANY_BAND):
            raise ValueError(
                f"percent must be from 1 to 100, and n_bands from 1 to {ANY_BAND}"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature values needed to pass screening.

        Near duplicates fall below it with probability at most ``SCREENING_FALSE_NEGATIVE_RATE``.
        """
        n, similarity = self.n_hashes, self.percent / 100
        pmf = (
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        )
        return sum(tail <= SCREENING_FALSE_NEGATIVE_RATE for tail in accumulate(pmf))

    @cached_property
    def coefficients(self) -> np.ndarray:
        counters = np.arange(2 * self.n_hashes, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        return mix64(mix64(counters)).reshape(2, self.n_hashes, 1)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A text with at least one but fewer than ``shingle_words`` words produces a single shingle.
        """
        for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), SHINGLING_BYTES):
            word_lists = split_words(pc.ascii_lower(texts[chunk]))
            encoded = word_lists.flatten().dictionary_encode()
            word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
            shingles = hash_ngrams(word_hashes, self.shingle_words)
            offsets = lengths_to_offsets(list_lengths(word_lists)).tolist()
            for start, end in zip(offsets, offsets[1:], strict=False):
                if end - start < self.shingle_words:
                    yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
                else:
                    yield sorted_distinct(
                        shingles[start : end - self.shingle_words + 1]
                    )

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [x.view(np.int64) for x in self.shingle_sets(texts)], pa.list_(pa.int64())
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return 16 bits of each multiply-add-shift hash's minimum (Dietzfelbinger, 1996)."""
        multipliers, increments = self.coefficients
        keys = shingles >> 32
        minima = np.full(self.n_hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), SHINGLES_PER_STEP):
            hashes = multipliers * keys[start : start + SHINGLES_PER_STEP]
            hashes += increments
            np.minimum(minima, hashes.min(axis=1), out=minima)
        return mix64(minima).astype("<u2").tobytes()

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signature of each text's shingle set."""
        shingle_sets = list(self.shingle_sets(texts))
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(map(self.signature, shingle_sets), pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()


class TileBatch:
    """A batch of complete tiles, sorted by ``tile``.

    Within each tile, ``left`` rows are compared with ``right`` rows. A pair is skipped if its rows
    are in the same ``component``, or if they collide in an earlier band, whose tile handles it.
    """

    def __init__(self, rows: pa.Table, minhash: MinHash):
        self.rows, self.minhash = rows, minhash
        self.keys, self.left, self.right, self.sizes, self.components = (
            rows[name].to_numpy().copy()
            for name in ("tile", "left", "right", "n_shingles", "component")
        )
        packed = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2")
        self.signatures = packed.reshape(len(rows), minhash.n_hashes)
        bands = packed.reshape(-1, minhash.band_rows).T
        self.bands = hash_ngrams(bands, minhash.band_rows).reshape(
            len(rows), minhash.n_bands
        )
        self.tiles = np.split(
            np.arange(len(rows)), np.flatnonzero(np.diff(self.keys)) + 1
        )

    def screen(self) -> pa.Table:
        """Return the rows that are in at least one pair that passes signature screening."""
        is_candidate = np.zeros(len(self.rows), bool)
        for tile in self.tiles:
            for row, candidates in self._candidates(tile):
                is_candidate[row] = is_candidate[candidates] = True
        return self.rows.filter(is_candidate)

    def confirm(self) -> pa.Table:
        """Verify candidates on ``text`` and return a spanning forest of the matching components."""
        shingle_sets = list(
            self.minhash.shingle_sets(self.rows["text"].combine_chunks())
        )
        edges = []
        for tile in self.tiles:
            counter = _OverlapCounter(
                shingle_sets, tile, self.left[tile].sum() >= NUMBERED_TILE_ROWS
            )
            for row, candidates in self._candidates(tile):
                intersection = counter.count(row, candidates, self.sizes[candidates])
                union = self.sizes[row] + self.sizes[candidates] - intersection
                matched = self.components[
                    candidates[100 * intersection >= self.minhash.percent * union]
                ]
                if len(matched):
                    src = self.components[row]
                    edges += [(src, dst) for dst in set(matched)]
                    self.components[tile[np.isin(self.components[tile], matched)]] = src
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["src", "dst"]
        )

    def _candidates(self, tile: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        band = self.keys[tile[0]] & ANY_BAND
        right_rows = tile[self.right[tile]]
        sizes = self.sizes[right_rows]
        percent = self.minhash.percent
        for row in tile[self.left[tile]]:
            size = self.sizes[row]
            candidates = right_rows[
                ((right_rows > row) | ~self.left[right_rows])
                & (self.components[right_rows] != self.components[row])
                & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
            ]
            if len(candidates) and 0 < band < ANY_BAND:
                candidates = candidates[
                    (self.bands[candidates, :band] != self.bands[row, :band]).all(1)
                ]
            if len(candidates):
                matches = self.signatures[candidates] == self.signatures[row]
                candidates = candidates[
                    matches.sum(1, dtype=np.uint16) >= self.minhash.min_agreement
                ]
            if len(candidates):
                yield row, candidates


class _OverlapCounter:
    """Computes shingle set intersection sizes between one row of a tile and other rows."""

    def __init__(
        self, shingle_sets: list[np.ndarray], tile: np.ndarray, dictionary_encode: bool
    ):
        self.sets = {row: shingle_sets[row] for row in tile.tolist()}
        self.marks = None
        if dictionary_encode:
            all_shingles = np.concatenate(list(self.sets.values()))
            distinct, codes = np.unique(all_shingles, return_inverse=True)
            ends = np.cumsum([len(shingles) for shingles in self.sets.values()])
            self.sets = dict(zip(self.sets, np.split(codes, ends[:-1]), strict=True))
            self.marks = np.zeros(len(distinct), bool)

    def count(self, row: int, candidates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        shingles = self.sets[row]
        candidate_shingles = np.concatenate([self.sets[i] for i in candidates.tolist()])
        if self.marks is None:
            return row_sums(
                shingles[shingles[:-1].searchsorted(candidate_shingles)]
                == candidate_shingles,
                sizes,
            )
        self.marks[shingles] = True
        counts = row_sums(self.marks.take(candidate_shingles), sizes)
        self.marks[shingles] = False
        return counts
