"""Jobs that load, inspect and export the ad and user feature stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import ITEM_KINDS, TEST_CUTOFF
from adfunnel.functions.documents import parse_numeric_fields
from adfunnel.functions.numbers import finite_or_null
from adfunnel.operators.candidates import candidate_store
from adfunnel.operators.factors import FactorModel
from adfunnel.operators.feature_store import (
    STORES,
    FeatureStore,
    get_earliest_writes,
    filter_keyless_writes,
    last_writes,
    merge_documents,
    extract_price_writes,
    read_stores,
    update_stores,
    upsert_writes,
    filter_valid_writes,
)
from adfunnel.operators.ordering import union_all
from adfunnel.operators.serving_stores import ServingStores
from adfunnel.plans.recall import recommend_top_items
from adfunnel.sources.commands import hash_commands, set_commands
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.output import Output
from adfunnel.sources.tables import read_table, read_tables


def feature_store_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load ads, profiles and later writes into the stores, keeping the first document per key.

    ``doc_values`` holds the numeric values parsed from each stored document.
    """
    output = Output(spark, out_dir)
    writes = read_table(spark, data_dir, "feature_writes")

    def load_store(store: FeatureStore, table: KeyedTable) -> None:
        table.insert_absent(store.documents(read_table(spark, data_dir, store.source)))
        table.insert_absent(get_earliest_writes(store.writes(writes)))

    def read_documents(store: FeatureStore) -> DataFrame:
        numeric_fields = parse_numeric_fields(F.col("doc"), store.fields)
        parsed = store.table(output).read().select("*", numeric_fields)
        values = F.array(*store.fields).cast("array<float>").alias("doc_values")
        store_name = F.lit(store.name).alias("store_name")
        return parsed.select(store_name, "entity_id", "write_id", "doc", values)

    update_stores(output, load_store)
    return union_all(map(read_documents, STORES))


def feature_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: int = TEST_CUTOFF,
) -> DataFrame:
    """Upsert feature writes into the stores, keeping the latest document per key.

    Writes after ``cutoff`` are applied first, so fresh values are available while the backlog is
    still being processed. Writes without a key are quarantined in ``keyless_writes``.
    """
    output = Output(spark, out_dir)
    writes = read_table(spark, data_dir, "feature_writes")
    output.keyed("keyless_writes", "write_id").insert_absent(
        filter_keyless_writes(writes).distinct()
    )
    is_fresh = F.col("time_stamp") > cutoff
    for batch in (writes.filter(is_fresh), writes.filter(~is_fresh)):
        upsert_writes(batch, output)
    return read_stores(output)


def merge_feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each candidate's latest valid user and ad documents; ad fields take precedence.

    A field defaults to -1 if the document that takes precedence has no numeric value for it.
    """
    candidates, writes = read_tables(spark, data_dir, "recall_sets", "feature_writes")
    documents = {
        store: last_writes(filter_valid_writes(store.writes(writes)))
        for store in STORES
    }
    return merge_documents(candidates, documents).dropDuplicates(
        ["user_id", "adgroup_id"]
    )


def stale_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose stored price differs from their latest price write.

    ``n_users`` is the number of users whose candidate sets contain the ad.
    """
    ads, writes, candidates = read_tables(
        spark, data_dir, "ad_feature", "feature_writes", "recall_sets"
    )
    latest_writes = (
        extract_price_writes(writes)
        .distinct()
        .groupBy("adgroup_id")
        .agg(
            F.max(F.struct("time_stamp", "write_id", "price")).alias("latest"),
            F.count("*").alias("n_writes"),
        )
    )
    prices = ads.join(latest_writes, "adgroup_id").select(
        "adgroup_id",
        finite_or_null(F.col("price")).alias("stored_price"),
        F.col("latest.price").alias("latest_price"),
        F.col("latest.time_stamp").alias("latest_time"),
        "n_writes",
    )
    stale_prices = prices.filter("stored_price IS DISTINCT FROM latest_price")
    user_counts = candidates.groupBy("adgroup_id").agg(F.count("*").alias("n_users"))
    return stale_prices.join(user_counts, "adgroup_id", "left").fillna(0, ["n_users"])


def export_store_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Export features, top-N lists and candidate sets as Redis bulk-load files.

    Writes one directory of text files per store for ``redis-cli --pipe``. Loading is idempotent: it
    replaces top-N lists, keeps existing features and adds to the sets. If ``store_dir`` is set,
    sets and features are read from the stores there, and existing features are overwritten.
    """
    if store_dir:
        serving = ServingStores(Output(spark, store_dir))
        candidates = candidate_store(serving.output).read()
        documents = map(serving.documents, STORES)
    else:
        candidates = read_table(spark, data_dir, "recall_sets")
        documents = (x.documents(read_table(spark, data_dir, x.source)) for x in STORES)
    commands = [set_commands(candidates, "recall_sets")]
    for store, store_documents in zip(STORES, documents, strict=True):
        entries = store_documents.select("entity_id", "doc")
        commands.append(hash_commands(entries, store.name, keep_existing=not store_dir))
    for kind in ITEM_KINDS:
        top_items = recommend_top_items(
            FactorModel.in_service(spark, data_dir, kind), kind
        )
        commands.append(hash_commands(top_items, f"recall_{kind.name}"))
    table = Output(spark, out_dir).table(
        "store_commands", "text", partition_by=["store_name"]
    )
    table.replace(union_all(commands))
    return table.read()


JOBS = (
    feature_store_load,
    feature_store_upsert,
    merge_feature_documents,
    stale_price_report,
    export_store_commands,
)
