"""The layout of the click model's feature vector, shared by training and serving."""

import itertools
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.domain import (
    MISSING,
    PROFILE_FIELDS,
    CATEGORICAL_PROFILE_FIELDS,
    NUMERIC_PROFILE_FIELDS,
    SERVING_LABELS,
)
from adfunnel.functions.literals import literal

NUMERIC_FEATURES = ("price", *NUMERIC_PROFILE_FIELDS)
FEATURES = ("pid", *NUMERIC_FEATURES, *CATEGORICAL_PROFILE_FIELDS)


def feature_value(feature: str) -> Column:
    """Return a feature with null or non-finite numbers imputed as -1. Null placements stay null."""
    return F.expr(_feature_value_sql(feature))


def _feature_value_sql(feature: str) -> str:
    if feature == "pid":
        return feature
    if feature in PROFILE_FIELDS:
        return f"coalesce({feature}, {MISSING})"
    return f"if(abs({feature}) < double('inf'), double({feature}), {MISSING})"


def feature_label(feature: str) -> Column:
    """Return a one-hot feature's value as a string."""
    return feature_value(feature).cast("string")


@dataclass(frozen=True)
class FeatureLayout:
    """Features in vector order. Those with ``labels`` are one-hot encoded; the rest are numeric.

    Labels are inlined in SQL expressions, so cardinality should be low. Use ``LabelDictionary``
    for high-cardinality features.
    """

    labels: Mapping[str, Sequence[str]]
    features: Sequence[str] = FEATURES

    @classmethod
    def from_slots(cls, slots: Sequence[str]) -> "FeatureLayout":
        """Build a layout from slot names; the inverse of ``slots``."""
        parts = [slot.partition("=") for slot in slots]
        labels = {}
        for feature, separator, label in parts:
            if separator:
                labels[feature] = (*labels.get(feature, ()), label)
        return cls(labels, tuple(dict.fromkeys(feature for feature, _, _ in parts)))

    @property
    def slots(self) -> list[str]:
        """The name of each vector position: ``feature`` or ``feature=label``."""
        names = []
        for feature in self.features:
            labels = self.labels.get(feature)
            names += (
                [feature]
                if labels is None
                else [f"{feature}={label}" for label in labels]
            )
        return names

    def knows(self, *features: str) -> Column:
        """Return whether the layout contains a row's label for every given feature."""
        conditions = [
            feature_value(feature).isin(self._values(feature)) for feature in features
        ]
        return reduce(operator.and_, conditions)

    def index_of(self, feature: str) -> Column:
        """Return the index of a row's label within a one-hot feature, or null if unknown."""
        return F.expr(f"int({self._slot(feature, itertools.count())})")

    def vector(self) -> Column:
        """Build a row's feature vector. An unknown label is encoded as all zeros."""
        slots = []
        for feature in self.features:
            value = _feature_value_sql(feature)
            if feature in self.labels:
                slots += [
                    f"{value} <=> {literal(label)}" for label in self._values(feature)
                ]
            else:
                slots.append(value)
        return F.expr(f"array({', '.join(f'double({slot})' for slot in slots)})")

    def dot(
        self, weights: str, weight_columns: Mapping[str, str] | None = None
    ) -> Column:
        """Return the dot product of ``vector`` and a SQL array of weights.

        ``weight_columns`` maps features to nullable columns holding the label's weight. The
        result is null if a label has neither such a weight nor a slot.
        """
        terms, slots = [], itertools.count()
        for feature in self.features:
            value = _feature_value_sql(feature)
            if feature in self.labels:
                slot = self._slot(feature, slots)
                weight_sql = (weight_columns or {}).get(feature, "NULL")
                terms.append(f"coalesce({weight_sql}, get({weights}, {slot}))")
            else:
                terms.append(f"get({weights}, {next(slots)}) * {value}")
        return F.expr(" + ".join(terms))

    def _slot(self, feature: str, slots: Iterator[int]) -> str:
        entries = [
            f"{literal(label)}, {next(slots)}" for label in self._values(feature)
        ]
        return (
            f"map({', '.join(entries)})[{_feature_value_sql(feature)}]"
            if entries
            else "NULL"
        )

    def _values(self, feature: str) -> list[str] | list[int]:
        """Return a feature's labels in its column's type, avoiding a per-row cast."""
        labels = self.labels.get(feature, ())
        return (
            [int(label) for label in labels]
            if feature in PROFILE_FIELDS
            else list(labels)
        )


SERVING_LAYOUT = FeatureLayout(SERVING_LABELS)
