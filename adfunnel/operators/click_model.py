"""Training, persistence and scoring for the logistic regression click model."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import PLACEMENTS
from adfunnel.functions.literals import literal
from adfunnel.functions.numbers import sigmoid
from adfunnel.operators.encoding import SERVING_LAYOUT, FeatureLayout
from adfunnel.operators.labels import (
    MAX_INLINE_LABELS,
    LabelDictionary,
    select_by_feature,
    with_label_value,
)
from adfunnel.session import create_small_df
from adfunnel.sources.files import contains_mllib_model
from adfunnel.sources.scratch import scratch_folder
from adfunnel.sources.tables import read_table
from adfunnel.sources.versioned import VersionedTable

# A saved model is a ctr_models row plus its slot names, which record the label order, and the
# path to its rare-label weights.
MODEL_SCHEMA = (
    "model_id long, intercept double, weights array<double>, slots array<string>,"
    " rare_features array<string>, rare_folder string"
)
RARE_SCHEMA = "feature string, label string, label_index int, weight double"

MAX_ITERATIONS = 100

# Finite substitute for the infinite intercept implied by single-class training data.
SATURATED_LOGIT = 36.0


@dataclass(frozen=True)
class ClickModel:
    """Weights for unscaled features, with the layout that maps them to vector slots.

    ``rare_features`` have more labels than the layout lists. The weights of those additional
    labels are stored in the table at ``rare_folder``.
    """

    layout: FeatureLayout
    intercept: float
    weights: Sequence[float]
    model_id: int = 0
    rare_features: Sequence[str] = ()
    rare_folder: str | None = None

    @classmethod
    def in_service(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> "ClickModel":
        """Load the model from ``model_dir`` if given, otherwise the latest in ctr_models."""
        if model_dir:
            return cls.load(spark, model_dir)
        return cls.newest(read_table(spark, data_dir, "ctr_models"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        """Load a model written by ``save``, or an MLlib model trained on serving vectors."""
        if not contains_mllib_model(spark, path):
            return cls.newest(VersionedTable(spark, path).read())
        model = LogisticRegressionModel.load(path)
        weights = model.coefficients.toArray().tolist()
        return cls.from_record(
            {"model_id": 0, "intercept": model.intercept, "weights": weights}
        )

    @classmethod
    def newest(cls, models: DataFrame) -> "ClickModel":
        """Return the model with the highest id in a table of saved models."""
        row: Row | None = models.orderBy(F.desc("model_id")).first()
        if row is None:
            raise LookupError("there is no saved click model")
        return cls.from_record(row.asDict())

    @classmethod
    def from_record(cls, record: dict) -> "ClickModel":
        """Deserialize a saved model. Records without slot names use the ctr_models layout."""
        layout = (
            FeatureLayout.from_slots(record["slots"])
            if "slots" in record
            else SERVING_LAYOUT
        )
        if len(record["weights"]) != len(layout.slots):
            raise ValueError(
                f"model {record['model_id']} needs {len(layout.slots)} weights"
            )
        rare_fields = tuple(record.get("rare_features", ())), record.get("rare_folder")
        return cls(
            layout,
            record["intercept"],
            tuple(record["weights"]),
            record["model_id"],
            *rare_fields,
        )

    def to_record(self) -> dict:
        return {
            "model_id": self.model_id,
            "intercept": self.intercept,
            "weights": list(self.weights),
            "slots": self.layout.slots,
            "rare_features": list(self.rare_features),
            "rare_folder": self.rare_folder,
        }

    def save(
        self, table: VersionedTable, overwrite: bool = False, **settings
    ) -> "ClickModel":
        """Save the weights and label order atomically, and return the reloaded model."""
        table.check_writable(overwrite)
        model = replace(self, model_id=table.version() + 1)
        if self.rare_folder:
            model = replace(
                model, rare_folder=f"{table.path}/rare_labels/{uuid.uuid4().hex}"
            )
            self._rare_labels(table.spark).write.parquet(model.rare_folder)
        model_df = create_small_df(
            table.spark, [tuple(model.to_record().values())], MODEL_SCHEMA
        )
        table.replace(model_df, info=settings)
        return self.newest(table.read())

    def for_serving(self) -> "ClickModel":
        """Return a copy with zero weights for servable placements not seen in training."""
        placements = tuple(
            dict.fromkeys([*self.layout.labels.get("pid", ()), *PLACEMENTS])
        )
        features = tuple(dict.fromkeys(["pid", *self.layout.features]))
        layout = FeatureLayout({**self.layout.labels, "pid": placements}, features)
        slot_weights = dict(zip(self.layout.slots, self.weights, strict=True))
        return replace(
            self,
            layout=layout,
            weights=[slot_weights.get(slot, 0.0) for slot in layout.slots],
        )

    def weight_of(self, slot: str) -> float:
        return self.weights[self.layout.slots.index(slot)]

    def weight_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight with its feature and, if one-hot, label and label_index."""
        weights = iter(self.weights)
        inline_weights = [
            (feature, label, index, next(weights))
            for feature in self.layout.features
            for index, label in enumerate(self.layout.labels.get(feature, [None]))
        ]
        weights_df = create_small_df(spark, inline_weights, RARE_SCHEMA)
        return (
            weights_df.union(self._rare_labels(spark))
            if self.rare_folder
            else weights_df
        )

    def with_logit(self, df: DataFrame, output_column: str = "logit") -> DataFrame:
        """Add each row's click log odds, or null if any of its labels is unknown to the model."""
        weight_columns = {
            feature: f"_{feature}_weight" for feature in self.rare_features
        }
        for feature, column in weight_columns.items():
            rare_labels = self._rare_labels(df.sparkSession)
            df = with_label_value(df, rare_labels, feature, "weight", column)
        logit = self.intercept + self.layout.dot(literal(self.weights), weight_columns)
        return df.withColumn(output_column, logit).drop(*weight_columns.values())

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the ``logit`` and ``probability`` columns."""
        return self.with_logit(df).withColumn("probability", sigmoid(F.col("logit")))

    def _rare_labels(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RARE_SCHEMA).parquet(self.rare_folder)


def fit_click_model(
    cells: DataFrame, labels: LabelDictionary, penalty: float = 0.0
) -> ClickModel:
    """Fit on ``cells``: aggregated rows of encoded features with ``n_rows`` and ``n_clicks``.

    Minimizes the mean log loss plus penalty / 2 times the squared weights of the standardized
    features. The intercept is not regularized. Vectors are sparse and labels stay in their table,
    so each label adds only one coefficient to the optimizer.
    """
    intercept, coefficients = _fit_coefficients(cells, labels, penalty)
    weights = []
    for feature, start in labels.first_slots.items():
        weights += coefficients[
            start : start + len(labels.frequent.get(feature, [None]))
        ].tolist()
    model = ClickModel(labels.layout, intercept, tuple(weights))
    if not labels.rare_features:
        return model

    spark = cells.sparkSession
    slot_weights = pa.table(
        {"slot": np.arange(len(coefficients)), "weight": coefficients}
    )
    slot = select_by_feature(labels.first_slots) + F.col("label_index")
    rare_labels = labels.rows.filter(F.col("label_index") >= MAX_INLINE_LABELS)
    rare_labels = rare_labels.join(
        spark.createDataFrame(slot_weights), slot == F.col("slot")
    )
    folder = scratch_folder(spark, "rare-labels")
    rare_labels.select("feature", "label", "label_index", "weight").write.parquet(
        folder
    )
    return replace(model, rare_features=labels.rare_features, rare_folder=folder)


def _fit_coefficients(
    cells: DataFrame, labels: LabelDictionary, penalty: float
) -> tuple[float, np.ndarray]:
    clicks = F.col("n_clicks").cast("double")
    non_clicks = F.col("n_rows") - F.col("n_clicks")
    totals = cells.agg(
        F.sum("n_rows"), F.sum("n_clicks"), F.sum(clicks**2 + non_clicks**2)
    )
    n_rows, n_clicks, sum_squared_weights = totals.first()
    if not n_rows or n_clicks in (0, n_rows):
        intercept = (
            0.0 if not n_rows else SATURATED_LOGIT if n_clicks else -SATURATED_LOGIT
        )
        return intercept, np.zeros(labels.n_slots)

    outcomes = F.stack(
        F.lit(2), F.lit(1.0), clicks, F.lit(0.0), non_clicks.cast("double")
    )
    vectors = labels.with_sparse_vectors(cells, "n_rows", "n_clicks")
    weighted = vectors.select("features", outcomes.alias("label", "weight")).filter(
        "weight > 0"
    )
    # MLlib's variance treats each weighted row as one observation. This factor rescales the
    # regularization to match a fit on the unaggregated rows.
    variance_correction = (n_rows - sum_squared_weights / n_rows) / (n_rows - 1)
    model = LogisticRegression(
        weightCol="weight",
        regParam=penalty * variance_correction,
        maxIter=MAX_ITERATIONS,
    ).fit(weighted)
    return model.intercept, model.coefficients.toArray()
