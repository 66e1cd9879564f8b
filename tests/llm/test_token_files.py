import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from adfunnel.llm import jobs
from adfunnel.llm.inputs import WORD_TOKENIZER_FILE, resolve_vocabulary_path
from adfunnel.llm.kernels import tokenizing
from adfunnel.llm.kernels.hashing import hash_strings
from adfunnel.llm.kernels.rans import N_SLOTS, RansCodec, normalize_counts
from adfunnel.llm.token_files import read_token_files, write_token_files
from adfunnel.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_column, documents, generate_text
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, token_ids array<int>, length string"


def skewed_tokens(n: int) -> tuple[np.ndarray, RansCodec]:
    tokens = np.random.default_rng(n).zipf(1.3, n) % 70_000
    return tokens, RansCodec(normalize_counts(np.bincount(tokens, minlength=1)))


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 1025, 70_001, 1_200_003])
def test_rans_codec_round_trip(n):
    tokens, codec = skewed_tokens(n)
    assert codec.frequencies.sum() == N_SLOTS
    assert np.array_equal(codec.decode(codec.encode(tokens)), tokens)


def test_block_compresses_near_entropy_and_decodes_from_any_checkpoint():
    tokens, codec = skewed_tokens(1_500_000)
    block = codec.encode(tokens)
    probabilities = np.unique(tokens, return_counts=True)[1] / len(tokens)
    assert 8 * len(block) / len(tokens) < 1.04 * -(
        probabilities @ np.log2(probabilities)
    )
    for start, stop in [
        (0, 5),
        (2**20 - 8, 2**20 + 12),
        (1_400_000, 1_500_000),
        (77, 77),
    ]:
        assert np.array_equal(codec.decode(block, start, stop), tokens[start:stop])


def test_codec_rejects_corrupt_blocks_and_mismatched_frequency_tables():
    tokens, codec = skewed_tokens(5000)
    block = codec.encode(tokens)
    # Simulate two kinds of corruption: a bit flip and truncation.
    for corrupt_block in (
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
        block[:-8],
    ):
        with pytest.raises(ValueError, match="damaged"):
            codec.decode(corrupt_block)
    with pytest.raises(ValueError, match="frequency table"):
        skewed_tokens(4000)[1].decode(block)
    with pytest.raises(ValueError, match="lacks"):
        codec.encode(np.array([0]))


@pytest.mark.usefixtures("tiny_batches")
def test_documents_are_sorted_across_files_and_blocks(spark, tmp_path):
    rng = np.random.default_rng(0)
    token_lists = [
        rng.integers(0, 80_000 // (1 + n % 2), n % 40).tolist() for n in range(200)
    ]
    rows = [
        (3 * n - 30, token_lists[n], "clash") for n in rng.permutation(200).tolist()
    ]
    write_token_files(
        create_small_df(spark, rows, SCHEMA), str(tmp_path), None, 1, 60, 1000
    )
    offsets = accumulate((len(ids) + 1 for ids in token_lists), initial=0)
    expected = [
        (3 * n - 30, next(offsets), [*ids, 1]) for n, ids in enumerate(token_lists)
    ]
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path), (1, 120)))
        == expected[11:51]
    )

    paths = sorted(tmp_path.glob("blocks/*.parquet"))
    stored_doc_ids = [
        doc_id
        for path in paths
        for ids in pq.read_table(path)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert len(paths) > 3 and stored_doc_ids == [row[0] for row in expected]


def test_token_files_handle_duplicates_nulls_and_empty_input(spark, tmp_path):
    docs = create_small_df(
        spark, [(2, [7], ""), (2, [7], ""), (1, None, ""), (None, [5], "")], SCHEMA
    )
    write_token_files(docs, f"{tmp_path}/odd")
    expected = [(None, 0, [5]), (1, 1, []), (2, 1, [7]), (2, 2, [7])]
    assert collect_sorted_rows(read_token_files(spark, f"{tmp_path}/odd")) == expected
    write_token_files(docs.limit(0), f"{tmp_path}/empty")
    assert read_token_files(spark, f"{tmp_path}/empty").isEmpty()


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ` b` Ab, ÀB?! <|ENDOFTEXT|> J\u030c.",
        generate_text(1, 30_000),
    ]
    path = resolve_vocabulary_path(name)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    write_token_files(documents(spark, texts), str(tmp_path), path)
    assert (
        collect_column(read_token_files(spark, str(tmp_path)), "token_ids") == expected
    )


def test_cache_eviction_and_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 5000)
    monkeypatch.setattr(
        tokenizing, "hash_strings", lambda words: hash_strings(words) % 50
    )
    encoder = tokenizing.Encoder(
        Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER_FILE)).to_str()
    )
    assert encoder.by_word
    for text in [generate_text(seed % 4, 100) for seed in range(10)]:
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == encoder.tokenizer.encode(text).ids
        )


def test_job_digests_match_reference_tokenizer(spark, small_data):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_rows(jobs.token_file_digests(spark, small_data)) == expected
