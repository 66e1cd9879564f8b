"""Jobs that fit, refresh and tune the latent factor models."""

from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import BRAND, CATEGORY, DEFAULT_SEED, ITEM_KINDS, ItemKind
from adfunnel.functions.numbers import all_not_null
from adfunnel.operators.als import FactorTrainer, FitSettings, solve_side
from adfunnel.operators.factors import FactorModel, get_model_table
from adfunnel.operators.ordering import explode_ranked, union_all
from adfunnel.operators.ratings import (
    count_actions,
    ratings_from_counts,
    ratings_from_log,
)
from adfunnel.operators.skew import lookup_join
from adfunnel.session import run_concurrently, create_small_df
from adfunnel.sources.output import Output
from adfunnel.sources.schemas import FACTORS, count_schema
from adfunnel.sources.scratch import materialize
from adfunnel.sources.tables import TableFiles, read_table
from adfunnel.sources.versioned import VersionedTable

RANK_GRID = (5, 10, 20)
REG_PARAM_GRID = (0.1, 0.3)
# Hold out one in N user-item pairs: those whose two ids are equal modulo N.
HOLDOUT_FOLDS = 5


def model_path(output: Output, kind: ItemKind) -> str:
    return output.path(f"{kind.name}_model")


def read_counts(spark: SparkSession, path: str, kind: ItemKind) -> DataFrame:
    """Read counts written by ``behavior_count_tables``, or a same-schema CSV with a header."""
    table = VersionedTable(spark, path, "csv")
    if table.exists():
        return table.read()
    return TableFiles(path, "csv", count_schema(kind)).read(spark)


def fit_and_save(
    ratings: DataFrame,
    settings: FitSettings,
    path: str,
    overwrite: bool = False,
    checkpoint_dir: str | None = None,
    start: DataFrame | None = None,
) -> FactorModel:
    """Fit a model and return the saved copy. Checkpoints default to ``<path>_checkpoint``."""
    get_model_table(ratings.sparkSession, path).check_writable(overwrite)
    trainer = FactorTrainer(ratings, settings.n_factors)
    model = trainer.fit(settings, start, checkpoint_dir or f"{path}_checkpoint")
    return model.save(path, asdict(settings), overwrite)


def train_factor_model(
    spark: SparkSession,
    data_dir: str,
    output: Output,
    kind: ItemKind,
    settings: FitSettings,
    counts_dir: str | None,
    checkpoint_dir: str | None,
    overwrite: bool,
) -> DataFrame:
    """Fit on the behaviour log, or on ``counts_dir`` if set. Returns one row per saved vector."""
    keys = ["user_id", kind.id_column]
    if counts_dir:
        counts = read_counts(spark, counts_dir, kind)
    else:
        log = read_table(spark, data_dir, "behavior_log")
        counts = materialize(count_actions(log, keys), "counts")
    ratings = ratings_from_counts(counts, kind)
    path = model_path(output, kind)
    model = fit_and_save(ratings, settings, path, overwrite, checkpoint_dir)
    output.report(
        f"{kind.name}_model",
        n_pairs_without_id=counts.filter(~all_not_null(*keys)).count(),
    )
    return model.rows().withColumn("factors", F.col("vec").cast(FACTORS)).drop("vec")


def cate_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_factors: int = FitSettings.n_factors,
    penalty: float = FitSettings.penalty,
    seed: int = DEFAULT_SEED,
    counts_dir: str | None = None,
    checkpoint_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compute user-category ratings, then fit and save the factor model."""
    output = Output(spark, out_dir)
    settings = FitSettings(n_factors, penalty, seed=seed)
    return train_factor_model(
        spark,
        data_dir,
        output,
        CATEGORY,
        settings,
        counts_dir,
        checkpoint_dir,
        overwrite,
    )


def brand_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_factors: int = FitSettings.n_factors,
    penalty: float = FitSettings.penalty,
    seed: int = DEFAULT_SEED,
    counts_dir: str | None = None,
    checkpoint_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compute user-brand ratings, then fit and save the factor model."""
    output = Output(spark, out_dir)
    settings = FitSettings(n_factors, penalty, seed=seed)
    return train_factor_model(
        spark, data_dir, output, BRAND, settings, counts_dir, checkpoint_dir, overwrite
    )


def _category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        ratings_from_log(read_table(spark, data_dir, "behavior_log"), CATEGORY),
        "ratings",
    )


def cate_model_warm_start(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Retrain the category model on current ratings, warm-starting from saved category vectors.

    Training is deterministic, and the new vectors stay comparable with the old. Returns one row
    per vector element.
    """
    initial_factors = read_table(spark, data_dir, CATEGORY.factor_table).toDF(
        "item_id", "vec"
    )
    ratings = _category_ratings(spark, data_dir)
    path = model_path(Output(spark, out_dir), CATEGORY)
    model = fit_and_save(ratings, FitSettings(), path, overwrite, start=initial_factors)
    elements = F.posexplode("vec").alias("slot", "factor_value")
    return model.rows().select("side", "entity_id", elements)


def cate_model_implicit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
) -> DataFrame:
    """Recommend five categories per user with implicit-feedback ALS.

    Ratings are treated as confidence, and unobserved pairs as zero preference.
    """
    path = Output(spark, out_dir).path("cate_model_implicit")
    settings = FitSettings(implicit=True, seed=seed)
    model = fit_and_save(_category_ratings(spark, data_dir), settings, path, overwrite)
    ranked = explode_ranked(
        model.top_items(CATEGORY.list_length), "matches", CATEGORY.rank_column
    )
    return ranked.withColumnRenamed("item_id", CATEGORY.id_column)


def cate_model_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
) -> DataFrame:
    """Grid-search rank and regularization by holdout RMSE, and save the best category model."""
    path = model_path(Output(spark, out_dir), CATEGORY)
    get_model_table(spark, path).check_writable(overwrite)
    is_holdout = F.pmod("user_id", HOLDOUT_FOLDS) == F.pmod("item_id", HOLDOUT_FOLDS)
    ratings = _category_ratings(spark, data_dir)
    trainer = FactorTrainer(ratings.filter(~is_holdout), max(RANK_GRID))
    squared_error = F.pow(F.col("score") - F.col("rating"), 2)

    def fit_and_evaluate(settings: FitSettings) -> tuple[FactorModel, Row]:
        fitted = trainer.fit(settings)
        model = replace(fitted, users=materialize(fitted.users, "users"))
        metrics = model.score(ratings).agg(
            F.count_if(~is_holdout).alias("n_train"),
            F.count(F.when(is_holdout, squared_error)).alias("n_test"),
            F.sqrt(F.avg(F.when(~is_holdout, squared_error))).alias("train_rmse"),
            F.sqrt(F.avg(F.when(is_holdout, squared_error))).alias("test_rmse"),
        )
        return model, metrics.first()

    def sort_key(settings: FitSettings) -> tuple:
        return (
            trials[settings][1].test_rmse or 0.0,
            settings.n_factors,
            -settings.penalty,
        )

    grid = [
        FitSettings(*values, seed=seed) for values in product(RANK_GRID, REG_PARAM_GRID)
    ]
    trials = dict(
        zip(grid, run_concurrently(spark, fit_and_evaluate, grid), strict=True)
    )
    best = min(grid, key=sort_key)
    trials[best][0].save(path, asdict(best), overwrite)
    return create_small_df(
        spark,
        [
            (params.n_factors, params.penalty, *trials[params][1], params == best)
            for params in grid
        ],
        "n_factors int, penalty double, n_train long, n_test long,"
        " train_rmse double, test_rmse double, is_best boolean",
    )


def user_fold_in(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute vectors for active users missing from the saved category model, without retraining.

    Writes the user factors with the new vectors added. Returns one row per new vector element.
    """
    output = Output(spark, out_dir)
    model = FactorModel.in_service(spark, data_dir, CATEGORY)
    log = read_table(spark, data_dir, "behavior_log")
    known_users = model.users.select("user_id")
    ratings = lookup_join(
        ratings_from_log(log, CATEGORY), known_users, "user_id", "left_anti", origin=log
    )
    factors = solve_side(
        materialize(ratings, "ratings"), "user_id", model.items, FitSettings()
    )
    new_users = output.publish("folded_in_users", factors)

    stored = read_table(spark, data_dir, "user_factors")
    vector = F.coalesce(CATEGORY.vector_column, F.col("vec").cast(FACTORS))
    merged = stored.join(new_users, "user_id", "full").withColumn(
        CATEGORY.vector_column, vector
    )
    output.publish("user_factors", merged.select(stored.columns))
    elements = new_users.select("*", F.posexplode("vec").alias("slot", "factor_value"))
    return elements.select("user_id", "slot", "n_ratings", "factor_value")


def item_fold_in(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute vectors for rated categories and brands missing from the saved models.

    Recall can't retrieve ads for an item without a vector. Each new vector is fitted to the ratings
    of known users. Writes both updated factor tables, and returns only the new vectors.
    """
    output = Output(spark, out_dir)
    log = read_table(spark, data_dir, "behavior_log")

    def fold_in(kind: ItemKind) -> DataFrame:
        model = FactorModel.in_service(spark, data_dir, kind)
        stored = read_table(spark, data_dir, kind.factor_table)
        new_item_log = lookup_join(
            log, stored.select(kind.id_column), kind.id_column, "left_anti"
        )
        ratings = materialize(ratings_from_log(new_item_log, kind), "ratings")
        factors = solve_side(ratings, "item_id", model.users, FitSettings())
        new_items = materialize(
            factors.withColumn("vec", F.col("vec").cast(FACTORS)), "new-items"
        )
        output.publish(
            kind.factor_table, stored.union(new_items.select("item_id", "vec"))
        )
        return new_items.select(F.lit(kind.name).alias("kind"), "*")

    return union_all(run_concurrently(spark, fold_in, ITEM_KINDS)).withColumnRenamed(
        "vec", "factors"
    )


JOBS = (
    cate_model_train,
    brand_model_train,
    cate_model_warm_start,
    cate_model_implicit,
    cate_model_search,
    user_fold_in,
    item_fold_in,
)
