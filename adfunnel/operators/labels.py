"""One-hot feature labels, stored as a table because dirty input can have unbounded cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adfunnel.domain import CATEGORICAL_PROFILE_FIELDS
from adfunnel.operators.encoding import (
    FEATURES,
    FeatureLayout,
    feature_label,
    feature_value,
)
from adfunnel.operators.ordering import top_n_per_group, with_global_index
from adfunnel.operators.skew import lookup_join
from adfunnel.sources.scratch import materialize, scratch_folder
from adfunnel.sources.versioned import VersionedTable

MAX_INLINE_LABELS = 32


def get_label_sources(
    impressions: DataFrame, profiles: DataFrame
) -> dict[str, DataFrame]:
    """Map features to their full source tables, so serving covers labels absent from samples."""
    return {"pid": impressions, **dict.fromkeys(CATEGORICAL_PROFILE_FIELDS, profiles)}


def select_by_feature(values: Mapping[str, int]) -> Column:
    """Map the ``feature`` column to its entry in ``values``."""
    cases = [
        F.when(F.col("feature") == feature, value) for feature, value in values.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("int"))


def with_label_value(
    df: DataFrame, label_table: DataFrame, feature: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` by looking up each row's label in a (feature, label, value_col) table."""
    lookup = (
        label_table.filter(F.col("feature") == feature)
        .select("label", value_col)
        .toDF("_label", output_col)
    )
    labelled = df.withColumn("_label", feature_label(feature))
    return lookup_join(labelled, lookup, "_label", "left").drop("_label")


@dataclass(frozen=True)
class LabelDictionary:
    """A label vocabulary: ``rows`` of (feature, label, n_rows, label_index), plus cardinalities.

    ``frequent`` holds each feature's most frequent labels, which are inlined in query plans. Only
    features with additional labels need a lookup join.

    Vectors follow ``features`` order: a one-hot block if categorical, otherwise a single slot.
    """

    rows: DataFrame
    sizes: Mapping[str, int]
    frequent: Mapping[str, Sequence[str]]
    features: Sequence[str] = FEATURES

    @classmethod
    def fit(cls, sources: Mapping[str, DataFrame]) -> "LabelDictionary":
        """Index each feature's labels from 0 by descending frequency, then by code point."""
        labels = [
            df.select(
                F.lit(feature).alias("feature"), feature_label(feature).alias("label")
            )
            for feature, df in sources.items()
        ]
        groups = reduce(DataFrame.union, labels).dropna().groupBy("feature", "label")
        counts = materialize(groups.agg((-F.count("*")).alias("rarity")), "labels")
        top_df = top_n_per_group(
            counts, ["feature"], ["rarity", "label"], MAX_INLINE_LABELS + 1
        )
        top_rows = sorted(top_df.collect(), key=lambda row: row.place)
        top_labels = {
            name: [row.label for row in top_rows if row.feature == name]
            for name in sources
        }
        sizes = {feature: len(labels) for feature, labels in top_labels.items()}
        ranked, index = top_df, F.col("place") - 1

        if max(sizes.values()) > MAX_INLINE_LABELS:
            ranked = with_global_index(counts, ["feature", "rarity", "label"])
            ranges = (
                ranked.groupBy("feature").agg(F.min("index"), F.count("*")).collect()
            )
            index = F.col("index") - select_by_feature(
                {feature: start for feature, start, _ in ranges}
            )
            sizes |= {feature: size for feature, _, size in ranges}

        n_rows = (-F.col("rarity")).alias("n_rows")
        index = index.cast("int").alias("label_index")
        frequent = {
            feature: tuple(labels[:MAX_INLINE_LABELS])
            for feature, labels in top_labels.items()
        }
        return cls(ranked.select("feature", "label", n_rows, index), sizes, frequent)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "LabelDictionary":
        table = VersionedTable(spark, path)
        manifest = table.manifest(version)
        return cls(table.read(manifest.version), **manifest.info)

    def save(self, table: VersionedTable) -> None:
        table.replace(self.rows, info={"sizes": self.sizes, "frequent": self.frequent})

    def plus(self, *numeric_features: str) -> "LabelDictionary":
        """Return a copy with the given numeric features appended to its vectors."""
        return replace(self, features=(*self.features, *numeric_features))

    @property
    def layout(self) -> FeatureLayout:
        """The vector layout of the frequent labels."""
        return FeatureLayout(self.frequent, self.features)

    @property
    def rare_features(self) -> tuple[str, ...]:
        """The features that have labels beyond those in ``frequent``."""
        return tuple(
            name for name, size in self.sizes.items() if size > len(self.frequent[name])
        )

    @property
    def first_slots(self) -> dict[str, int]:
        widths = (self.sizes.get(feature, 1) for feature in self.features)
        return dict(zip(self.features, accumulate(widths, initial=0), strict=False))

    @property
    def n_slots(self) -> int:
        return sum(self.sizes.get(feature, 1) for feature in self.features)

    @property
    def columns(self) -> list[str]:
        """The encoded columns needed to assemble the feature vector."""
        return [*self.features, *map(_index_column_name, self.sizes)]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_index`` for each one-hot feature."""
        for feature in self.rare_features:
            df = with_label_value(
                df, self.rows, feature, "label_index", _index_column_name(feature)
            )
        inlined = [
            feature for feature in self.sizes if feature not in self.rare_features
        ]
        return df.withColumns(
            {_index_column_name(name): self.layout.index_of(name) for name in inlined}
        )

    def block(self, feature: str) -> Column:
        """Return one feature's slice of an encoded row's vector."""
        if feature not in self.sizes:
            return F.array(feature_value(feature).cast("double"))
        index = F.col(_index_column_name(feature))
        zero = F.lit(0.0)
        trailing_zeros = F.array_repeat(zero, self.sizes[feature] - 1 - index)
        return F.concat(
            F.array_repeat(zero, index), F.array(F.lit(1.0)), trailing_zeros
        )

    def dense_vector(self) -> Column:
        """Return an encoded row's vector as a dense array."""
        if self.rare_features:
            return F.concat(*map(self.block, self.features))
        return self.layout.vector()

    def with_sparse_vectors(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns`` from encoded rows and add ``features`` as a sparse MLlib vector."""
        indices, values = [], []
        for feature, offset in self.first_slots.items():
            is_one_hot = feature in self.sizes
            indices.append(
                offset + F.col(_index_column_name(feature))
                if is_one_hot
                else F.lit(offset)
            )
            values.append(
                F.lit(1.0) if is_one_hot else feature_value(feature).cast("double")
            )
        vector_struct = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            F.lit(self.n_slots).alias("size"),
            F.array(indices).alias("indices"),
            F.array(values).alias("values"),
        )
        # Spark can't cast the underlying struct to VectorUDT, so round-trip it through Parquet.
        spark = df.sparkSession
        folder = scratch_folder(df.sparkSession, "vectors")
        df.select(*columns, vector_struct.alias("features")).write.parquet(folder)
        schema = StructType(
            [*df.select(*columns).schema, StructField("features", VectorUDT())]
        )
        return spark.read.schema(schema).parquet(folder)


def _index_column_name(feature: str) -> str:
    return f"{feature}_index"
