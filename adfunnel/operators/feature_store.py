"""Ad and user feature stores, each holding one JSON document per entity."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.domain import MISSING, PROFILE_FIELDS
from adfunnel.functions.documents import parse_numeric_fields, to_document
from adfunnel.functions.numbers import finite_or_null
from adfunnel.operators.ordering import union_all
from adfunnel.operators.skew import lookup_join
from adfunnel.session import run_concurrently
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.output import Output
from adfunnel.sources.schemas import SCHEMAS

WRITE_HISTORY = "write_history"


@dataclass(frozen=True)
class FeatureStore:
    """A feature store definition. ``addressed`` is the SQL predicate that selects its writes."""

    name: str
    source: str
    key: str
    fields: Sequence[str]
    addressed: str

    def table(self, output: Output) -> KeyedTable:
        return output.keyed(self.name, "entity_id")

    def history(self, output: Output) -> KeyedTable:
        """Return the table where a stream tracks each key's ``first`` and ``last`` write."""
        return output.keyed(f"{WRITE_HISTORY}/{self.name}", "entity_id")

    def typed_table(self, output: Output) -> KeyedTable:
        """Return the table of the source's original key and fields, with no writes applied."""
        return output.keyed(f"{self.name}_typed", self.key)

    def documents(self, source_df: DataFrame) -> DataFrame:
        """Convert source rows to the ``writes`` schema, with a null write id and timestamp."""
        record = F.struct(
            *[finite_or_null(F.col(name)).alias(name) for name in self.fields]
        )
        return source_df.select(
            F.col(self.key).alias("entity_id"),
            F.lit(None).cast("long").alias("write_id"),
            F.lit(None).cast("long").alias("time_stamp"),
            to_document(record).alias("doc"),
        )

    def writes(self, feature_writes: DataFrame) -> DataFrame:
        """Return this store's writes as (entity_id, write_id, time_stamp, doc)."""
        filtered = feature_writes.filter(self.addressed)
        return filtered.select(
            F.col(self.key).alias("entity_id"), "write_id", "time_stamp", "doc"
        )

    def current(self, source_df: DataFrame, feature_writes: DataFrame) -> DataFrame:
        """Return the source's key and fields after upserting the latest valid write per key."""
        updates = self.decode(
            last_writes(filter_valid_writes(self.writes(feature_writes)))
        )
        unchanged = source_df.select(updates.columns).join(
            updates, self.key, "left_anti"
        )
        return unchanged.unionByName(updates)

    def decode(self, documents: DataFrame) -> DataFrame:
        """Parse documents into the source table's key and typed fields.

        Out-of-range values become null, and fractions are truncated for integer fields.
        """
        parsed = documents.select(
            "entity_id", parse_numeric_fields(F.col("doc"), self.fields)
        )
        types = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[self.source]
        }
        typed_cols = [
            F.col(name).try_cast(types[name]).alias(name) for name in self.fields
        ]
        return parsed.select(F.col("entity_id").alias(self.key), *typed_cols)


AD_STORE = FeatureStore(
    name="ad_features",
    source="ad_feature",
    key="adgroup_id",
    fields=("price",),
    addressed="adgroup_id IS NOT NULL",
)
USER_STORE = FeatureStore(
    name="user_features",
    source="user_profile",
    key="user_id",
    fields=PROFILE_FIELDS,
    addressed="adgroup_id IS NULL AND user_id IS NOT NULL",
)
STORES = (AD_STORE, USER_STORE)
ALL_FIELDS = (*AD_STORE.fields, *USER_STORE.fields)


def merge_documents(
    pairs: DataFrame,
    documents: Mapping[FeatureStore, DataFrame],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Inner join (user_id, adgroup_id) pairs to both documents and merge their fields.

    Ad fields take precedence. A field is -1 if the document that takes precedence has no numeric
    value for it. Documents are parsed once per key, before the join. See ``lookup_join`` for
    ``origin``.
    """
    missing, merged = F.lit(float(MISSING)), pairs
    field_cols = [
        F.when(F.array_contains("names", x), F.coalesce(x, missing)) for x in ALL_FIELDS
    ]
    for store in STORES:
        docs = documents[store].withColumn("names", F.json_object_keys("doc"))
        parsed = docs.select(
            "entity_id", "names", parse_numeric_fields(F.col("doc"), ALL_FIELDS)
        )
        values = parsed.select("entity_id", F.array(field_cols)).toDF(
            store.key, store.name
        )
        merged = lookup_join(
            merged, values, store.key, origin=pairs if origin is None else origin
        )
    fields = [
        F.coalesce(F.col(AD_STORE.name)[i], F.col(USER_STORE.name)[i], missing).alias(
            name
        )
        for i, name in enumerate(ALL_FIELDS)
    ]
    return merged.select(*pairs.columns, *fields)


def update_stores(
    output: Output, update: Callable[[FeatureStore, KeyedTable], object]
) -> None:
    """Run an update on both stores concurrently."""
    run_concurrently(
        output.spark, lambda store: update(store, store.table(output)), STORES
    )


def upsert_writes(feature_writes: DataFrame, output: Output) -> None:
    """Upsert a batch of writes, keeping the latest per key regardless of batch arrival order."""

    def upsert(store: FeatureStore, table: KeyedTable) -> None:
        table.merge(last_writes(store.writes(feature_writes)), last_writes)

    update_stores(output, upsert)


def read_stores(output: Output) -> DataFrame:
    """Return the union of both stores, with a ``store_name`` column identifying the source."""
    return union_all(
        store.table(output).read().select(F.lit(store.name).alias("store_name"), "*")
        for store in STORES
    )


def filter_keyless_writes(feature_writes: DataFrame) -> DataFrame:
    """Return the writes that have neither an ad id nor a user id."""
    return feature_writes.filter("adgroup_id IS NULL AND user_id IS NULL")


def filter_valid_writes(writes: DataFrame) -> DataFrame:
    """Return the writes whose document is a valid JSON object."""
    parsed = writes.select("*", parse_numeric_fields(F.col("doc"), []))
    return parsed.filter("is_object").drop("is_object")


def get_earliest_writes(writes: DataFrame) -> DataFrame:
    """Return the earliest write per key, ordered by timestamp and then write id."""
    return _deduplicate_by_key(writes, F.min)


def last_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per key. Documents from the source table sort as the oldest."""
    return _deduplicate_by_key(writes, F.max)


def sortable_write_struct() -> Column:
    """Build a struct that sorts writes in the order they are applied."""
    return F.struct("time_stamp", "write_id", "doc")


def _deduplicate_by_key(
    writes: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    deduplicated = writes.groupBy("entity_id").agg(
        agg_fn(sortable_write_struct()).alias("write")
    )
    return deduplicated.select(
        "entity_id", "write.write_id", "write.time_stamp", "write.doc"
    )


def extract_price_writes(feature_writes: DataFrame) -> DataFrame:
    """Return ad price writes as (adgroup_id, time_stamp, write_id, price), keeping duplicates."""
    parsed = AD_STORE.writes(feature_writes).select(
        "*", parse_numeric_fields(F.col("doc"), ["price"])
    )
    return parsed.filter("price IS NOT NULL").select(
        F.col("entity_id").alias("adgroup_id"),
        "time_stamp",
        "write_id",
        F.col("price").cast("float"),
    )
