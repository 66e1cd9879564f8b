"""Hashed unigram, prefix and bigram features, and counterfactual identity term substitution."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.kernels.hashing import hash_ngrams, hash_strings, mix64
from adfunnel.llm.kernels.ragged import (
    build_list_array,
    list_lengths,
    parent_indices,
    sorted_distinct,
)
from adfunnel.llm.kernels.words import normalize_text, split_words

# Word prefixes act as stems, so a model generalizes across inflections of the same word.
STEM_LENGTHS = range(3, 9)
SENTENCE_END = r"[.!?\n]+"


class _WordFeatures:
    """The flattened words of a batch of texts, with features per distinct word and per bigram."""

    def __init__(self, texts: pa.Array):
        word_lists = split_words(normalize_text(texts))
        encoded = word_lists.flatten().dictionary_encode()
        prefixes = (
            pc.utf8_slice_codeunits(encoded.dictionary, 0, n) for n in STEM_LENGTHS
        )
        prefix_hashes = map(hash_strings, prefixes)
        self.own_features = np.column_stack(
            [mix64(hash_strings(encoded.dictionary)), *prefix_hashes]
        )
        self.lengths = list_lengths(word_lists)
        self.codes, self.rows = encoded.indices.to_numpy().astype(
            np.intp
        ), parent_indices(self.lengths)
        self.pair_features = hash_ngrams(self.own_features[self.codes, 0], 2)


def all_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct feature hashes of each text as signed integers."""
    words = _WordFeatures(texts)
    ends = np.cumsum(words.lengths)
    feature_sets = []
    for start, end in zip(ends - words.lengths, ends, strict=True):
        word_features = words.own_features[sorted_distinct(words.codes[start:end])]
        feature_sets.append(
            sorted_distinct(
                np.append(word_features, words.pair_features[start : max(end - 1, 0)])
            )
        )
    return build_list_array(
        np.concatenate(feature_sets).view(np.int64),
        np.fromiter(map(len, feature_sets), np.int64),
    )


def extract_feature_indices(texts: pa.Array, vocabulary: Sequence[int]) -> pa.ListArray:
    """Return the ``vocabulary`` indices of each text's distinct features."""
    words = _WordFeatures(texts)
    vocab_array = pa.array(vocabulary, pa.int64())

    def lookup_indices(hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(hashes.ravel().view(np.int64), vocab_array)
        return indices.fill_null(-1).to_numpy().reshape(hashes.shape)

    word_indices = lookup_indices(words.own_features)
    bigram_indices = lookup_indices(words.pair_features)
    has_known_feature = (word_indices >= 0).any(axis=1)[words.codes]
    word_indices = word_indices[words.codes[has_known_feature]]
    is_valid_bigram = (bigram_indices >= 0) & (words.rows[1:] == words.rows[:-1])
    word_keys = (words.rows[has_known_feature, None] << 32 | word_indices)[
        word_indices >= 0
    ]
    keys = sorted_distinct(
        np.append(word_keys, (words.rows[1:] << 32 | bigram_indices)[is_valid_bigram])
    )
    return build_list_array(
        keys.astype(np.int32), np.bincount(keys >> 32, minlength=len(texts))
    )


def generate_counterfactual_pairs(
    texts: pa.Array, substitutions: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (original, counterfactual) phrases for every substitution of each identity term.

    A phrase is the term and its two neighbours in the sentence, since a substitution cannot
    affect features further away.
    """
    sentences = split_words(
        normalize_text(pc.split_pattern_regex(texts, SENTENCE_END).flatten())
    )
    is_term = pc.is_in(sentences.flatten(), pa.array(substitutions.keys(), pa.string()))
    matching_sentences = sentences.take(
        sentences.value_parent_indices().filter(is_term).unique()
    )
    for words in matching_sentences.to_pylist():
        for i, word in enumerate(words):
            before = words[max(i - 1, 0) : i]
            after = words[i + 1 : i + 2]
            for replacement in substitutions.get(word, ()):
                yield " ".join([*before, word, *after]), " ".join(
                    [*before, replacement, *after]
                )
