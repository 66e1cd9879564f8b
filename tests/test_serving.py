"""Tests for serving ad requests."""

import json
import math
from dataclasses import replace

import pytest
from adfunnel.plans.feature_stores import merge_feature_documents
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_same_table,
    write_tables,
)

PROFILE = (1, 1, 1, 1, None, 1, 0, None)


def make_price_model(model_id: int, weight: float) -> tuple:
    return model_id, 0.0, [0.0, 0.0, weight] + [0.0] * 15


@pytest.fixture
def shop(tmp_path) -> str:
    return write_tables(
        tmp_path / "shop",
        ad_feature=[
            (ad, 1, 1, 1, 1, price)
            for ad, price in enumerate([5.0, 1.0, None, 5.0, 9.0])
        ],
        user_profile=[(1, *PROFILE), (2, *PROFILE)],
        recall_sets=[(1, ad) for ad in (4, 3, 2, 1, 0, 77)],
        ctr_models=[make_price_model(1, 0.5), make_price_model(2, -0.5)],
        ad_requests=[(1, 0, 1, None, "2", "1")],
    )


@pytest.mark.parametrize("job", [merge_feature_documents])
def test_duplicate_candidates_do_not_affect_result(spark, awkward_data, tmp_path, job):
    duplicates_dir = write_tables(
        tmp_path, recall_sets=make_edge_case_tables()["recall_sets"] * 2
    )
    assert_same_table(
        job(spark, f"{duplicates_dir},{awkward_data}"), job(spark, awkward_data)
    )


@pytest.fixture
def large_sets(shop, tmp_path) -> str:
    """Write a dataset of 200 users who share 150 candidates and each request the two cheapest."""
    return write_tables(
        tmp_path / "shop",
        ad_feature=[(ad, 1, 1, 1, 1, float(-(ad // 3))) for ad in range(150)],
        user_profile=[(user, *PROFILE) for user in range(200)],
        recall_sets=[(user, ad) for user in range(200) for ad in range(150)],
        ad_requests=[(user, 0, user, None, None, "2") for user in range(200)],
    )
