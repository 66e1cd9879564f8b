"""Encode batches of texts as token ids with the ``tokenizers`` library.

Tokenizing a word is much slower than a cache lookup, so if the tokenizer discards whitespace, each
distinct word is tokenized only once. If it also lowercases and splits off punctuation, "Word," is
assembled from the ids of "word" and ",". Both behaviours are detected with probe strings.
"""

import os
import re
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adfunnel.llm.kernels.hashing import hash_strings
from adfunnel.llm.kernels.ragged import (
    build_list_array,
    concat_rows,
    list_lengths,
    take_rows,
)
from adfunnel.llm.kernels.words import split_words

# A word cache is cleared once it exceeds this size.
MEMO_BYTES = 96 << 20
WORDS_PER_CALL = 256
SEPARATOR = "`"
SPACE_PROBE = " It's  2 odd\twords,\n'split' \r\n apart. "
# An added token matching this pattern can't span words or occur inside a plain word.
MARKER = r"[<\[]\S+"
# Latin letters unaffected by Unicode normalisation, with optional trailing punctuation.
PLAIN_WORD = r"^([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)$"
NORMALIZATION_PROBE = ["Word,", "ÉTÉ!?", "Größe.", "McAdam;", "end:"]


class Encoder:
    """Encodes texts as token ids, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator, probe_ids, *word_ids = self._ids(
            [SEPARATOR, SPACE_PROBE, *SPACE_PROBE.split()]
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.by_word = (
            probe_ids == [token_id for ids in word_ids for token_id in ids]
            and len(self.separator) == 1
            and all(re.fullmatch(MARKER, token.content) for token in added_tokens)
        )
        self.folds = self._ids(NORMALIZATION_PROBE) == self._ids(
            _normalize_words(NORMALIZATION_PROBE).to_pylist()
        )
        self.simple_words = _CachingEncoder(self._encode_words)
        self.any_words = _CachingEncoder(
            lambda words: self.simple_words.encode(_normalize_words(words))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))
        return (self.any_words if self.folds else self.simple_words).encode(texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in separator-joined batches, then split the result on the separator id."""
        chunks = [np.empty(0, np.int32)]
        for batch in batched(words.to_pylist(), WORDS_PER_CALL):
            ids = np.fromiter(
                self._ids([f" {SEPARATOR} ".join([*batch, ""])])[0], np.int32
            )
            ids[ids == self.separator[0]] = -1
            if np.count_nonzero(ids < 0) != len(batch):
                ids = np.array(
                    [x for word_ids in self._ids(batch) for x in (*word_ids, -1)],
                    np.int32,
                )
            chunks.append(ids)
        flat_ids = np.concatenate(chunks)
        return build_list_array(
            flat_ids[flat_ids >= 0],
            np.diff(np.flatnonzero(flat_ids < 0), prepend=-1) - 1,
        )

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            x.ids
            for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _normalize_words(words: pa.Array | list[str]) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation; leave other words unchanged."""
    separated = pc.replace_substring_regex(words, PLAIN_WORD, r"\1 \2")
    return pc.if_else(pc.equal(separated, words), words, pc.utf8_lower(separated))


class _CachingEncoder:
    """Encodes texts word by word, caching results in flat arrays a third the size of a dict."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self.encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if (
            sum(x.nbytes for x in (self.words, self.ids, self.hashes, self.rows))
            > MEMO_BYTES
        ):
            self._forget()
        words = split_words(texts)
        encoded = words.flatten().dictionary_encode()
        cache_rows = self._rows_of(encoded.dictionary)
        word_ids = take_rows(
            take_rows(self.ids, cache_rows), encoded.indices.to_numpy()
        )
        return concat_rows(word_ids, list_lengths(words))

    def _forget(self) -> None:
        self.words, self.ids = pa.array([""]), pa.array([[]], pa.list_(pa.int32()))
        self.hashes, self.rows = hash_strings(self.words), np.zeros(1, np.int32)

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct word, inserting it on a miss.

        Lookups use the hash, then compare the word itself to guard against collisions.
        """
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        positions = self.hashes.searchsorted(hashes)
        cache_rows = self.rows.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self.words.take(cache_rows), words))
        cache_rows[misses], new_words = len(self.words) + np.arange(
            len(misses)
        ), words.take(misses)

        self.ids = pa.concat_arrays([self.ids, self.encode_words(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        self.hashes = np.insert(self.hashes, positions[misses], hashes[misses])
        self.rows = np.insert(self.rows, positions[misses], cache_rows[misses])
        rows = np.empty_like(cache_rows)
        rows[order] = cache_rows
        return rows
