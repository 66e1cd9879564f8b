"""Vectorized 64-bit hashes of strings and n-grams, deterministic across processes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.kernels.ragged import build_list_array, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = values + GOLDEN_GAMMA
    values = (values ^ values >> 30) * FIRST_MULTIPLIER
    values = (values ^ values >> 27) * SECOND_MULTIPLIER
    return values ^ values >> 31


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute tabulation hashes by summing a pseudo-random value per (position, byte) pair."""
    lengths = pc.binary_length(strings).to_numpy()
    joined = pc.binary_join(
        build_list_array(strings.cast(pa.binary()), np.array([len(strings)])), b""
    )
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    keys = (positions << 8 | np.frombuffer(joined[0].as_py(), np.uint8)).view(np.uint64)
    prefix_sums = np.cumulative_sum(mix64(keys * GOLDEN_GAMMA), include_initial=True)
    return mix64(np.diff(prefix_sums[offsets]))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each window of ``width`` values along the first axis."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:n_ngrams].astype(np.uint64)
    for shift in range(1, width):
        ngram_hashes = mix64(ngram_hashes) + hashes[shift : shift + n_ngrams].astype(
            np.uint64, copy=False
        )
    return mix64(ngram_hashes)
