import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from adfunnel.llm import jobs
from adfunnel.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from adfunnel.llm.inputs import BYTE_RANKS_FILE, resolve_vocabulary_path
from adfunnel.llm.kernels.merges import BPEMerger
from adfunnel.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_column, documents, generate_text
from tests.support import explain_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.load(resolve_vocabulary_path(BYTE_RANKS_FILE))


def make_tiktoken_encoding(tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("depth", [3, 4, 7])
def test_single_and_lockstep_merges_match_tiktoken_with_shuffled_ranks(depth):
    rng = random.Random(depth)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 4))) for _ in range(25)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    pieces = [
        bytes(rng.choices(b"aab", k=rng.randint(5, 1 << depth))) for _ in range(200)
    ]
    merger = BPEMerger(tokens)
    encoding = make_tiktoken_encoding(tokens)
    expected = [encoding.encode_ordinary(piece.decode()) for piece in pieces]
    assert [merger.merge(piece) for piece in pieces] == expected
    assert merger.merge_in_lockstep(pieces, depth).to_pylist() == expected


@pytest.mark.usefixtures("tiny_batches")
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "ab" * 20_000,
        " " * 3000 + "x",
        generate_text(2, 50_000),
    ]
    docs = documents(spark, texts).withColumns(
        {"token_ids": F.lit("clash"), "decoded": F.lit(1)}
    )
    result = vocabulary.decode(vocabulary.encode(docs))
    encoding = make_tiktoken_encoding(vocabulary.tokens)
    expected = [(encoding.encode_ordinary(x or ""), (x or "").encode()) for x in texts]
    assert [row[2:] for row in collect_sorted_rows(result)] == expected
    assert collect_sorted_rows(vocabulary.round_trip(docs)) == collect_sorted_rows(
        result
    )
    assert vocabulary.decode(vocabulary.encode(docs.limit(0))).isEmpty()
    assert collect_column(
        vocabulary.encode(documents(spark, [None, ""])), "token_ids"
    ) == [[], []]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate(
        [None, [], [-1], [64, 10**6], [None], [vocabulary.tokens.index(b"a")]]
    )
    df = create_small_df(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_column(vocabulary.decode(df), "decoded") == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_job_encodes_once_without_shuffle(spark, small_data, vocabulary):
    encoding = make_tiktoken_encoding(vocabulary.tokens)
    expected = []
    for doc in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = encoding.encode_ordinary(doc["text"])
        digests = [
            sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), doc["text"])
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    result = jobs.byte_bpe_digests(spark, small_data)
    assert explain_plan(result).count(
        "apply_kernel"
    ) == 1 and "Exchange" not in explain_plan(result)
    assert collect_sorted_rows(result) == expected
