"""Tests for parsing, loading, upserting and exporting feature store documents."""

import json
import shlex
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adfunnel.domain import PROFILE_FIELDS
from adfunnel.functions.documents import parse_numeric_fields
from adfunnel.operators.feature_store import read_stores, upsert_writes
from adfunnel.plans import feature_stores, feature_stores_sql
from adfunnel.plans.recall_sql import TOP_BRANDS, TOP_CATEGORIES
from adfunnel.session import create_small_df
from adfunnel.sources.tables import read_table
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)


def test_parses_only_top_level_numbers_from_valid_json_objects(spark):
    # Synthetic documents, most of them deliberately malformed.
    expected = {
        '{"price": 1.5}': (True, 1.5),
        '{"price": 1, "price": 2e0}': (True, 2.0),
        '{"price": 1, "price": "2"}': (True, None),
        '{"a": {"price": 1}}': (True, None),
        '{"price": NaN}': (False, None),
        '{"price": 1,}': (False, None),
        '{"price": 1} {}': (False, None),
        '{"price": 1}, {"_end": 0}]': (False, None),
        '"price"': (False, None),
    }
    documents = create_small_df(spark, [(doc,) for doc in expected], "doc string")
    parsed = collect_sorted_rows(
        documents.select("doc", parse_numeric_fields(F.col("doc"), ["price"]))
    )
    assert {doc: (is_object, price) for doc, is_object, price in parsed} == expected


def test_load_keeps_first_document_across_crashes_and_reruns(
    spark, awkward_data, output, stop_before_commit
):
    stop_before_commit("user_features", 2)
    with pytest.raises(SimulatedCrash):
        feature_stores.feature_store_load(spark, awkward_data, output.folder)
    loaded = feature_stores.feature_store_load(spark, awkward_data, output.folder)
    expected = run_sql(awkward_data, feature_stores_sql.FIRST_DOCUMENT_VALUES)
    assert_same_table(loaded.drop("doc"), expected)
    assert_same_table(
        feature_stores.feature_store_load(spark, awkward_data, output.folder), loaded
    )

    null_profile = loaded.where(
        "store_name = 'user_features' AND entity_id = 778"
    ).first()
    assert json.loads(null_profile.doc) == dict.fromkeys(PROFILE_FIELDS)
    applied_writes = loaded.where("write_id IS NOT NULL").select("write_id", "doc")
    source_writes = read_table(spark, awkward_data, "feature_writes").select(
        "write_id", "doc"
    )
    assert (
        applied_writes.count() > 0 and applied_writes.subtract(source_writes).isEmpty()
    )


def test_upsert_keeps_latest_write_regardless_of_batching(spark, awkward_data, output):
    writes = read_table(spark, awkward_data, "feature_writes")
    for batch_filter in (
        "write_id >= 250",
        "write_id < 100",
        "write_id BETWEEN 50 AND 300",
    ):
        upsert_writes(writes.where(batch_filter), output)
    expected = run_sql(awkward_data, feature_stores_sql.LATEST_DOCUMENTS)
    assert_same_table(read_stores(output), expected)


def test_writes_without_key_are_quarantined(spark, awkward_data, output):
    feature_stores.feature_store_upsert(spark, awkward_data, output.folder)
    null_key_sql = "SELECT DISTINCT * FROM feature_writes WHERE coalesce(adgroup_id, user_id) IS NULL"
    assert_same_table(
        output.table("keyless_writes").read(), run_sql(awkward_data, null_key_sql)
    )


def test_exported_redis_commands_cover_all_stores(spark, awkward_data):
    exported = defaultdict(list)
    for store, command in collect_sorted_rows(
        feature_stores.export_store_commands(spark, awkward_data)
    ):
        *prefix, key, value = shlex.split(command)
        exported[store, " ".join(prefix)].append((int(key), json.loads(value)))

    tables = make_edge_case_tables()
    assert sorted(exported["recall_sets", "SADD"]) == sorted(tables["recall_sets"])
    assert dict(exported["user_features", "HSETNX user_features"]) == {
        user_id: dict(zip(PROFILE_FIELDS, values, strict=True))
        for user_id, *values in tables["user_profile"]
    }
    assert len(exported["ad_features", "HSETNX ad_features"]) == len(
        tables["ad_feature"]
    )
    for store, query in (("recall_cate", TOP_CATEGORIES), ("recall_brand", TOP_BRANDS)):
        items_by_user = {
            user_id: str(item_ids)
            for user_id, item_ids in exported[store, f"HSET {store}"]
        }
        assert items_by_user == dict(
            run_sql_to_pandas(awkward_data, query).itertuples(index=False)
        )
