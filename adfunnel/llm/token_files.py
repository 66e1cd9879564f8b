"""Compressed token files: rANS blocks under one shared frequency table.

A folder holds ``blocks/``, Parquet files in ascending ``doc_id`` order whose rows each wrap one
binary block (see ``kernels.rans``) with the ids and lengths of its documents, and
``manifest.json`` with the frequency table and the first token of every file. Spark commits the
blocks and the manifest comes last, so a folder is either whole or unreadable.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.batches import cache_per_worker, chunk_texts
from adfunnel.llm.kernels.ragged import (
    build_list_array,
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
)
from adfunnel.llm.kernels.rans import N_SLOTS, RansCodec, normalize_counts
from adfunnel.llm.kernels.tokenizing import Encoder
from adfunnel.llm.spans import sanitize_text
from adfunnel.session import shuffle_partitions
from adfunnel.sources import files
from adfunnel.sources.scratch import scratch_folder

FORMAT = "interleaved-rans-1"
BLOCK_SCHEMA = (
    "part int, offset long, first_id long, last_id long, "
    "doc_ids array<bigint>, lengths array<bigint>, block binary"
)
# Chunk size for tokenizing. Words repeated within a chunk are looked up only once.
TOKENIZING_BYTES = 4 << 20
# Small row groups limit the reader's memory use per batch when values are large.
SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    eos_token_id: int | None = None,
    block_tokens: int = 1 << 21,
    file_tokens: int = 1 << 27,
) -> None:
    """Write each row's tokens to a new directory, followed by ``eos_token_id`` if given.

    If ``tokenizer_file`` is given, it is used to tokenize ``text``; otherwise tokens are read from
    ``token_ids``. The file uses the ``tokenizers`` format, but executors don't need that library.
    Token ids must be in [0, 2**20), and null is treated as empty.

    Every row is written, with null ``doc_id`` first and duplicate ids ordered by token checksum.
    Other columns are ignored. Documents are never split, so a very long one gets its own block.
    """
    spark = docs.sparkSession
    staged_df = _stage_tokens(docs, tokenizer_file, eos_token_id)
    counts = _count_tokens(staged_df, block_tokens)
    frequencies = normalize_counts(counts).tolist()
    get_codec = cache_per_worker(spark, lambda: RansCodec(frequencies))

    sort_keys = ["doc_id", "checksum", "serial"]
    parallelism = min(shuffle_partitions(spark), math.ceil(counts.sum() / block_tokens))
    n_files = max(1, parallelism, math.ceil(counts.sum() / file_tokens))
    sorted_df = staged_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        lambda batches: _encode_blocks(batches, get_codec(), block_tokens), BLOCK_SCHEMA
    )
    written_df = _write(blocks_df, f"{path}/blocks", "none")

    end_offset = F.aggregate(
        "lengths", F.col("offset"), lambda acc, length: acc + length
    )
    sizes = dict(written_df.groupBy("part").agg(F.max(end_offset)).collect())
    starts = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    manifest = {"format": FORMAT, "frequencies": frequencies, "part_starts": starts}
    files.create_json(
        spark, f"{path}/manifest.json", manifest | {"n_blocks": written_df.count()}
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    raw: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    Blocks are decoded in parallel, and a corrupt or missing block raises an error. An inclusive
    ``id_range`` reads only the overlapping blocks and decodes from the nearest checkpoint.
    With ``raw``, token ids are returned as little-endian int32 bytes, which is cheaper.
    """
    manifest = files.read_json(spark, f"{path}/manifest.json")
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if manifest["format"] != FORMAT or blocks_df.count() != manifest["n_blocks"]:
        raise ValueError(f"{path} doesn't hold whole token files of format {FORMAT}")
    if id_range:
        min_id, max_id = id_range
        blocks_df = blocks_df.filter(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )
    frequencies = manifest["frequencies"]
    part_starts = manifest["part_starts"]
    get_decode_args = cache_per_worker(
        spark, lambda: (RansCodec(frequencies), part_starts)
    )
    schema = f"doc_id long, start long, token_ids {'binary' if raw else 'array<int>'}"
    return blocks_df.mapInArrow(
        lambda batches: _decode_blocks(batches, *get_decode_args(), id_range, raw),
        schema,
    )


def _stage_tokens(
    docs: DataFrame, tokenizer_file: str | None, eos_token_id: int | None
) -> DataFrame:
    """Stage token ids as packed bytes in shared scratch storage, because they are read twice."""
    spark = docs.sparkSession
    suffix = np.array([] if eos_token_id is None else [eos_token_id], np.int32)
    content, get_encoder = F.col("token_ids").cast("array<int>"), None
    if tokenizer_file:
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        content, get_encoder = sanitize_text("text"), cache_per_worker(
            spark, lambda: Encoder(tokenizer_json)
        )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, values in (batch.columns for batch in batches):
            if get_encoder is None:
                yield _pack_rows(doc_ids, values, suffix)
                continue
            for chunk in chunk_texts(values, TOKENIZING_BYTES):
                yield _pack_rows(
                    doc_ids[chunk], get_encoder().encode(values[chunk]), suffix
                )

    content_df = docs.select(F.col("doc_id").cast("long"), content.alias("content"))
    packed_df = content_df.mapInArrow(
        pack_batches, "doc_id long, length long, packed binary"
    ).withColumns(
        {"checksum": F.crc32("packed"), "serial": F.monotonically_increasing_id()}
    )
    return _write(packed_df, scratch_folder(spark, "tokens"), "zstd")


def _write(df: DataFrame, path: str, compression: str) -> DataFrame:
    df.write.options(**SMALL_ROW_GROUPS).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pack_rows(
    doc_ids: pa.Array, token_lists: pa.ListArray, suffix: np.ndarray
) -> pa.RecordBatch:
    token_ids = token_lists.flatten().to_numpy()
    lengths = list_lengths(token_lists)
    packed = []
    for row in np.split(token_ids, lengths_to_offsets(lengths)[1:])[:-1]:
        row = np.concatenate([row, suffix]).view(np.uint32)
        if (max_token_id := row.max(initial=0)) >= N_SLOTS:
            raise ValueError(f"token ids must lie in [0, {N_SLOTS})")
        packed.append(row.astype("<u2" if max_token_id < 1 << 16 else "<u4").tobytes())
    columns = [doc_ids, pa.array(lengths + len(suffix)), pa.array(packed, pa.binary())]
    return pa.record_batch(columns, ["doc_id", "length", "packed"])


def _unpack_tokens(batch: pa.RecordBatch) -> np.ndarray:
    pairs = zip(batch["packed"].to_pylist(), batch["length"].to_pylist(), strict=True)
    return np.concatenate(
        [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for x, n in pairs]
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], n_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(batch["length"].to_numpy(), n_tokens)
        )


def _count_tokens(staged_df: DataFrame, block_tokens: int) -> np.ndarray:
    """Count occurrences of each token id in the corpus. The result has at most 2**20 entries."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SLOTS, np.int64)
        for batch in _split_batches(batches, block_tokens):
            counts += np.bincount(_unpack_tokens(batch), minlength=N_SLOTS)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_df = staged_df.select("length", "packed").mapInArrow(
        count_partition, "token long, n long"
    )
    totals = partial_df.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens = totals["token"].to_numpy()
    counts = np.zeros(tokens.max(initial=0) + 1, np.int64)
    counts[tokens] = totals["n"].to_numpy()
    return counts


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], codec: RansCodec, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in _split_batches(batches, block_tokens):
        tokens = _unpack_tokens(batch)
        non_null_ids = batch["doc_id"].drop_null().to_pylist() or [None]
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "offset": [offset],
                "first_id": pa.array(non_null_ids[:1], pa.int64()),
                "last_id": pa.array(non_null_ids[-1:], pa.int64()),
                "doc_ids": build_list_array(batch["doc_id"], np.array([len(batch)])),
                "lengths": build_list_array(batch["length"], np.array([len(batch)])),
                "block": [codec.encode(tokens)],
            }
        )
        offset += len(tokens)


def _decode_blocks(
    batches: Iterable[pa.RecordBatch],
    codec: RansCodec,
    part_starts: list[int],
    id_range: tuple[int, int] | None,
    raw: bool,
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        selected_indices = [
            i
            for i, doc_id in enumerate(row["doc_ids"])
            if not id_range
            or (doc_id is not None and id_range[0] <= doc_id <= id_range[1])
        ]
        if selected_indices:
            offsets = lengths_to_offsets(row["lengths"])[
                selected_indices[0] : selected_indices[-1] + 2
            ]
            tokens = codec.decode(row["block"], int(offsets[0]), int(offsets[-1]))
            token_ids = build_list_array(tokens, np.diff(offsets))
            if raw:
                token_ids = pa.array(
                    [x.tobytes() for x in np.split(tokens, offsets[1:-1] - offsets[0])]
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()).take(
                        selected_indices
                    ),
                    "start": part_starts[row["part"]] + row["offset"] + offsets[:-1],
                    "token_ids": token_ids,
                }
            )
