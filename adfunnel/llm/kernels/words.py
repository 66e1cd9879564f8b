"""Normalise batches of texts and split them into words."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.kernels.ragged import build_list_array, list_lengths, row_sums

# Matches any separator between words, except one that is already a single space.
WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]{2,}|[^\pL\pM\pN ]"


def normalize_text(texts: pa.Array) -> pa.Array:
    """Normalise texts to lowercase NFKC alphanumeric words separated by single spaces."""
    nfkc_texts = [unicodedata.normalize("NFKC", text) for text in texts.to_pylist()]
    lowercased = pc.utf8_lower(pa.array(nfkc_texts, pa.string()))
    return pc.ascii_trim(
        pc.replace_substring_regex(lowercased, WORD_SEPARATOR_PATTERN, " "), " "
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    return drop_empty_strings(pc.ascii_split_whitespace(texts))


def drop_empty_strings(lists: pa.ListArray) -> pa.ListArray:
    strings = lists.flatten()
    non_empty = pc.binary_length(strings).to_numpy() > 0
    if non_empty.all():
        return lists
    return build_list_array(
        strings.filter(non_empty), row_sums(non_empty, list_lengths(lists))
    )
