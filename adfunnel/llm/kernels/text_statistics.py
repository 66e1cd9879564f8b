"""Text quality statistics for any language that separates words with spaces."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.kernels.hashing import hash_ngrams
from adfunnel.llm.kernels.ragged import (
    list_lengths,
    parent_indices,
    row_sums,
    sorted_distinct,
)
from adfunnel.llm.kernels.words import split_words, drop_empty_strings

# Each pattern defines one statistic: the fraction of words that match it.
WORD_PATTERNS = {
    "short_words": r"^.{1,3}$",
    "shouted_words": r"\p{Lu}\p{Lu}",
    "capitalised_words": r"^\p{Lu}\p{Ll}",
    "symbol_words": r"^[^\pL\pN]+$",
    "words_with_symbol_runs": r"[^\pL\pM\pN]{2}",
    "words_ending_clauses": r"[\pL\pM][.,;:?!]$",
}
STATISTICS = (
    "words",
    "word_length",
    *WORD_PATTERNS,
    "echoed_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)
# Pseudocount of plain words added to every text, so short texts don't produce extreme ratios.
SMOOTHING = 5


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text.

    Sizes are log-transformed and ratios are arcsine-square-root-transformed, which makes both
    approximately normal.
    """
    word_lists = split_words(texts)
    n_words = list_lengths(word_lists)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    row_ids = parent_indices(n_words)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return row_sums(vocab_values.to_numpy(zero_copy_only=False)[word_ids], n_words)

    counts = [
        sum_per_text(pc.match_substring_regex(encoded.dictionary, x))
        for x in WORD_PATTERNS.values()
    ]
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    counts.append(np.bincount(row_ids[1:][repeats_previous], minlength=len(texts)))
    counts += [
        _count_repeated_ngrams(word_ids, n_words, 1),
        _count_repeated_ngrams(word_ids, n_words, 3),
    ]
    ratios = [count / (n_words + SMOOTHING) for count in counts]

    line_lists = drop_empty_strings(pc.split_pattern(texts, "\n"))
    line_ids = line_lists.flatten().dictionary_encode().indices
    n_lines = list_lengths(line_lists)
    ratios.append(
        _count_repeated_ngrams(line_ids.to_numpy(), n_lines, 1) / (n_lines + SMOOTHING)
    )

    mean_word_length = (
        sum_per_text(pc.utf8_length(encoded.dictionary)) + 5 * SMOOTHING
    ) / (n_words + SMOOTHING)
    log_sizes = [np.log(n_words + SMOOTHING), np.log(mean_word_length)]
    return np.column_stack([*log_sizes, *np.arcsin(np.sqrt(ratios))])


def _count_repeated_ngrams(
    ids: np.ndarray, lengths: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the n-grams in each row that duplicate an earlier n-gram in the same row."""
    row_ids = parent_indices(lengths)
    hashes = hash_ngrams(ids, ngram_size)
    n_ngrams = len(hashes)
    row_bits = len(lengths).bit_length()
    keys = row_ids[:n_ngrams].astype(np.uint64) << (64 - row_bits) | hashes >> row_bits
    distinct_ngram_rows = sorted_distinct(
        keys[row_ids[:n_ngrams] == row_ids[ngram_size - 1 :]]
    ) >> (64 - row_bits)
    n_distinct = np.bincount(
        distinct_ngram_rows.astype(np.intp), minlength=len(lengths)
    )
    return np.maximum(lengths - ngram_size + 1, 0) - n_distinct
