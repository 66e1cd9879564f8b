"""Byte-level BPE encoding and decoding from a token ranks file. Neither requires a shuffle."""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.batches import CHUNK_BYTES, map_texts, cache_per_worker
from adfunnel.llm.kernels.merges import BPEMerger
from adfunnel.llm.kernels.ragged import (
    build_list_array,
    concat_rows,
    list_lengths,
    slice_by_size,
    take_rows,
)

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer: token bytes indexed by id (None if unused) and a pre-tokenization regex."""

    tokens: list[bytes | None]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len({token for token in self.tokens if token and len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, ranks_file: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        fields = Path(ranks_file).read_bytes().split()
        by_rank = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
        )
        return cls([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pattern)

    def encode(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``token_ids`` column. Each pre-token is merged independently, with no length limit.

        Null and empty texts produce no ids, and special token strings are encoded as plain text.
        Letter and digit classes follow the Unicode version of the ``regex`` package.
        """
        get_codec = self._codec(docs_df.sparkSession)
        ids = map_texts(lambda texts: get_codec().encode(texts), text_col, "array<int>")
        return docs_df.withColumn("token_ids", ids)

    def decode(self, docs_df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add a binary ``decoded`` column: null if the list is null or has a null or unknown id."""
        get_codec = self._codec(docs_df.sparkSession)

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in slice_by_size(list_lengths(id_lists), CHUNK_BYTES // 4):
                    yield get_codec().decode(id_lists[chunk])

        return docs_df.withColumn("decoded", decode_ids(ids_col))

    def round_trip(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and then decode, using one Python worker per task instead of two."""
        get_codec = self._codec(docs_df.sparkSession)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
            )

        result = map_texts(
            encode_and_decode, text_col, "token_ids array<int>, decoded binary"
        )
        fields = {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
        return docs_df.withColumn("token_ids", result).withColumns(fields)

    def _codec(self, spark: SparkSession) -> Callable[[], "_Codec"]:
        tokens, pattern = self.tokens, self.pattern
        return cache_per_worker(spark, lambda: _Codec(tokens, pattern))


class _Codec:
    """Batch encoder and decoder. Pre-tokens are deduplicated within each batch before merging."""

    def __init__(self, tokens: list[bytes | None], pattern: str):
        self.splitter = regex.compile(pattern)
        self.merger = BPEMerger(tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = [
            self.splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pretokens = pa.array(matches, pa.list_(pa.binary()))
        distinct = pretokens.flatten().dictionary_encode()
        token_ids = take_rows(
            self.merger.encode(distinct.dictionary), distinct.indices.to_numpy()
        )
        return concat_rows(token_ids, list_lengths(pretokens))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        tokens = self.merger.tokens
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        token_bytes = tokens.take(pc.if_else(in_range, ids, None))
        joined = pc.binary_join(
            build_list_array(token_bytes, list_lengths(id_lists)), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)
