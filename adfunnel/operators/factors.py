"""A latent factor model that scores user-item pairs by the dot product of their vectors."""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import ItemKind
from adfunnel.functions.numbers import dot
from adfunnel.operators.nearest import find_approximate_matches, find_exact_matches
from adfunnel.operators.skew import lookup_join
from adfunnel.sources.files import contains_mllib_model
from adfunnel.sources.tables import read_tables
from adfunnel.sources.versioned import VersionedTable

# The vector dimension of the user_factors, cate_factors and brand_factors tables.
N_FACTORS = 10


def get_model_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a saved model's table: side (user or item), entity_id, n_ratings and vec."""
    return VersionedTable(spark, path, partition_by=["side"])


@dataclass(frozen=True)
class FactorModel:
    """User factors (user_id, vec) and item factors (item_id, vec). Training adds n_ratings to both.

    If ``decimals`` is set, scores are rounded before ranking.
    """

    users: DataFrame
    items: DataFrame
    n_factors: int = N_FACTORS
    decimals: int | None = None

    @classmethod
    def in_service(
        cls,
        spark: SparkSession,
        data_dir: str,
        kind: ItemKind,
        model_dir: str | None = None,
    ) -> "FactorModel":
        """Load from ``model_dir`` if given, otherwise from the factor tables in ``data_dir``."""
        if model_dir:
            return cls.load(spark, model_dir)
        users, items = read_tables(spark, data_dir, "user_factors", kind.factor_table)
        users = users.select("user_id", F.col(kind.vector_column).alias("vec"))
        items = items.withColumnRenamed(kind.id_column, "item_id")
        return cls(users.filter(F.col("vec").isNotNull()), items)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by ``save``, or a saved MLlib ALS model."""
        if contains_mllib_model(spark, path):
            model = ALSModel.load(path)
            users = model.userFactors.selectExpr(
                "bigint(id) AS user_id", "features AS vec"
            )
            items = model.itemFactors.selectExpr(
                "bigint(id) AS item_id", "features AS vec"
            )
            return cls(users, items, model.rank)
        table = get_model_table(spark, path)
        manifest = table.manifest()
        factors = table.read(manifest.version)
        users, items = (
            factors.filter(F.col("side") == side).select(
                F.col("entity_id").alias(f"{side}_id"), "n_ratings", "vec"
            )
            for side in ("user", "item")
        )
        return cls(users, items, manifest.info["n_factors"])

    def save(self, path: str, settings: dict, overwrite: bool = False) -> "FactorModel":
        """Save the factors and training settings atomically, and return the reloaded model."""
        spark = self.users.sparkSession
        table = get_model_table(spark, path)
        table.check_writable(overwrite)
        table.replace(self.rows(), info=settings | {"n_factors": self.n_factors})
        return self.load(spark, path)

    def rows(self) -> DataFrame:
        """Return a fitted model's user and item factors in the ``get_model_table`` schema."""
        users, items = (
            vectors.select(
                F.lit(side).alias("side"),
                F.col(f"{side}_id").alias("entity_id"),
                "n_ratings",
                "vec",
            )
            for side, vectors in (("user", self.users), ("item", self.items))
        )
        return users.unionByName(items)

    def score(
        self,
        pairs: DataFrame,
        item_column: str = "item_id",
        output_column: str = "score",
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Add each pair's score, or null if the user or item is unknown to the model.

        See ``lookup_join`` for ``origin``.
        """
        origin = pairs if origin is None else origin
        users = self.users.select("user_id", F.col("vec").alias("_user_vec"))
        items = self.items.selectExpr(f"item_id AS {item_column}", "vec AS _item_vec")
        with_user = lookup_join(pairs, users, "user_id", "left", origin)
        with_vectors = lookup_join(with_user, items, item_column, "left", origin)
        score = dot("_user_vec", "_item_vec", self.n_factors)
        return with_vectors.select(*pairs.columns, score.alias(output_column))

    def top_items(
        self,
        k: int,
        candidates: DataFrame | None = None,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top k items as (item_id, score) structs in ``matches``.

        ``candidates`` restricts the item ids, and its other columns are added to the structs.
        ``exclude`` holds (user_id, item_id) pairs to filter out.
        """
        items = self.items.select("item_id", "vec")
        if candidates is not None:
            items = items.join(candidates, "item_id")
        if exclude is not None:
            exclude = exclude.withColumnRenamed("user_id", "query_id")
        matches = find_exact_matches(
            self._queries(), items, k, exclude=exclude, decimals=self.decimals
        )
        return matches.withColumnRenamed("query_id", "user_id")

    def approximate_top_items(self, k: int, seed: int) -> DataFrame:
        """Approximate ``top_items`` by scoring a small subset of items, at some cost in recall."""
        items = self.items.select("item_id", "vec")
        matches = find_approximate_matches(self._queries(), items, k, seed=seed)
        return matches.withColumnRenamed("query_id", "user_id")

    def _queries(self) -> DataFrame:
        return self.users.select(F.col("user_id").alias("query_id"), "vec")


def find_similar_items(
    items: DataFrame, k: int, n_factors: int = N_FACTORS
) -> DataFrame:
    """Return ``matches`` per item (as query_id): the top k other items by cosine similarity.

    Zero vectors can't be normalized and are excluded. Similarities are rounded to nine decimals
    so that parallel vectors tie regardless of magnitude.
    """
    with_norm = items.withColumn("length", F.sqrt(dot("vec", "vec", n_factors)))
    unit_vector = F.transform("vec", lambda x: x / F.col("length"))
    normalized = with_norm.filter(F.col("length") > 0).select(
        "item_id", unit_vector.alias("vec")
    )
    self_pairs = normalized.select(F.col("item_id").alias("query_id"), "item_id")
    queries = normalized.withColumnRenamed("item_id", "query_id")
    return find_exact_matches(queries, normalized, k, exclude=self_pairs, decimals=9)
