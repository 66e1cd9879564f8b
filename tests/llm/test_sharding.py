import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

from adfunnel.llm import jobs
from adfunnel.llm.sharding import assign_shards, write_shards
from adfunnel.session import create_small_df
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, source string, index string"
SOURCES = ["hot"] * 700 + ["mid"] * 211 + [None] * 60 + ["rare"] * 12


def make_corpus(spark, sources):
    return create_small_df(
        spark, [(n, source, "clash") for n, source in enumerate(sources)], SCHEMA
    )


def assert_shards_contiguous_and_balanced(
    assignments: pd.DataFrame, n_shards: int
) -> None:
    sizes = assignments.groupby("shard").size().reindex(range(n_shards), fill_value=0)
    assert sizes.sum() == len(assignments) and sizes.max() - sizes.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


@pytest.mark.usefixtures("many_partitions")
def test_shards_are_stratified_by_source_regardless_of_input_order(spark):
    docs = make_corpus(spark, SOURCES)
    sharded_df = assign_shards(docs, 12)
    assignments = sharded_df.toArrow().to_pandas().fillna({"source": "none"})
    assert_shards_contiguous_and_balanced(assignments, 12)
    counts = pd.crosstab(assignments.shard, assignments.source)
    assert (counts - counts.sum() / 12).abs().max().max() < 2
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), 12)
    ) == collect_sorted_rows(sharded_df)
    assert collect_sorted_rows(assign_shards(docs, 12, seed=1)) != collect_sorted_rows(
        sharded_df
    )


def test_single_row_sources_are_distributed_across_all_shards(spark):
    sharded_df = assign_shards(
        make_corpus(spark, ["hot"] * 800 + [str(n) for n in range(200)]), 5
    )
    counts = dict(
        sharded_df.where("source != 'hot'").groupBy("shard").count().collect()
    )
    assert len(counts) == 5 and min(counts.values()) > 20


def test_assign_shards_handles_duplicates_nulls_and_small_or_empty_input(spark):
    docs = create_small_df(spark, [(1, "a", "x")] * 4 + [(None, None, None)], SCHEMA)
    sharded_df = assign_shards(docs, 8)
    assert collect_sorted_rows(sharded_df.select(docs.columns)) == collect_sorted_rows(
        docs
    )
    assert_shards_contiguous_and_balanced(sharded_df.toArrow().to_pandas(), 8)
    assert assign_shards(docs.limit(0), 8).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus(spark, SOURCES[-90:]), 3), f"{tmp_path}/shards"
    )
    for shard in range(3):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_job_assigns_every_document_to_a_shard(spark, small_data):
    assignments = (
        jobs.shard_assignments(spark, small_data)
        .toArrow()
        .to_pandas()
        .sort_values("doc_id")
    )
    texts = (
        pd.read_parquet(f"{small_data}/documents.parquet").sort_values("doc_id").text
    )
    assert_shards_contiguous_and_balanced(assignments, 24)
    assert assignments["size"].tolist() == [len(text.encode()) + 8 for text in texts]
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
