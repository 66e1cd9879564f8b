"""Tests for ranking rows within a group without shuffling it to a single partition."""

import pytest

from adfunnel.operators.ordering import with_group_rank


@pytest.mark.usefixtures("many_partitions")
def test_group_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 10 = 0, NULL, id % 10 > 1) AS key")
    ranked = (
        with_group_rank(df, ["key"], ["id"]).toArrow().to_pandas().sort_values("id")
    )
    groups = ranked.groupby(ranked.key.map(repr))
    assert (ranked["rank"] == groups.cumcount()).all()
    assert (ranked.group_size == groups.id.transform("size")).all()
