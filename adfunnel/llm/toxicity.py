"""A toxicity classifier with a fairness penalty on sensitivity to identity terms.

The model is a logistic regression over binary word, stem and bigram features. Abusive text often
mentions identity groups, so a naive fit learns that those terms are toxic. To counter this, each
identity term in a labelled sentence is swapped for the others in its category, and the squared
logit difference is added to the loss (counterfactual logit pairing, Garg et al., 2019).

Weights are sparse and non-negative, so non-toxic text neither accumulates into a false positive in
a long document nor dilutes toxic content.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.batches import map_texts, sum_over_texts
from adfunnel.llm.kernels.ragged import list_lengths, parent_indices
from adfunnel.llm.kernels.text_features import (
    all_features,
    extract_feature_indices,
    generate_counterfactual_pairs,
)
from adfunnel.llm.spans import sanitize_text
from adfunnel.sources.scratch import materialize

# Neutral identity terms, one category per line. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer straight heterosexual homosexual transgender trans nonbinary",
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african european latino hispanic arab indigenous",
    "american mexican chinese indian german french spanish russian turkish nigerian",
    "woman man girl boy mother father immigrant refugee person",
    "women men girls boys mothers fathers immigrants refugees people",
    "female male young elderly blind deaf disabled autistic",
)
MAX_EXAMPLES = 20_000
# Feature selection considers at most this many features, the most frequent in the toxic examples.
MAX_CANDIDATES = 1 << 19
MAX_SWEEPS = 200
TOLERANCE = 1e-3
PHRASES_PER_STEP = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: feature hashes, their weights and the intercept."""

    features: list[int]
    weights: list[float]
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts score lowest."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            feature_indices = extract_feature_indices(texts, self.features)
            weights = np.array(self.weights)[feature_indices.flatten().to_numpy()]
            weight_sums = np.bincount(
                parent_indices(list_lengths(feature_indices)), weights, len(texts)
            )
            return pa.array(_sigmoid(self.intercept + weight_sums))

        return map_texts(predict_proba, text, "double")


def fit_toxicity_model(
    examples: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    sparsity: float = 0.3,
    ridge: float = 0.05,
    max_features: int = 2048,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (1 toxic, 0 non-toxic; other labels are ignored).

    ``fairness`` weights the squared logit difference of one swap relative to the log loss of one
    example; ``sparsity`` and ``ridge`` are the L1 and L2 penalties. Spark selects the
    ``max_features`` features most associated with toxic texts and aggregates the swap penalty. The
    weights are then fitted on the driver, so more than ``max_examples`` rows raise an error:
    downsample with ``sample_training_examples``. If either class is empty, every text scores the
    smoothed toxic rate.
    """
    labelled_df = examples.filter("label IN (0, 1)").select(
        sanitize_text("text").alias("text"), "label"
    )
    train_df = materialize(labelled_df, "examples")
    counts = Counter(dict(train_df.groupBy("label").count().collect()))
    if counts.total() > max_examples:
        raise ValueError(
            f"{counts.total()} examples are more than max_examples={max_examples}"
        )
    intercept = float(np.log((counts[1] + 0.5) / (counts[0] + 1)))
    if len(counts) < 2:
        return ToxicityModel([], [], intercept)

    vocabulary = _select_features(train_df, counts[1] / counts.total(), max_features)
    feature_indices = map_texts(
        lambda texts: extract_feature_indices(texts, vocabulary), "text", "array<int>"
    )
    train_table = train_df.select("label", feature_indices.alias("places")).toArrow()
    penalty_matrix = fairness * _counterfactual_penalty_matrix(
        train_df, vocabulary, identity_terms
    )
    penalty_matrix[np.diag_indices_from(penalty_matrix)] += ridge
    weights, intercept = _run_coordinate_descent(
        train_table, penalty_matrix, sparsity, intercept
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        [vocabulary[i] for i in nonzero], weights[nonzero].tolist(), intercept
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _select_features(train_df: DataFrame, base_rate: float, limit: int) -> list[int]:
    """Select the most toxic features by likelihood ratio. Each must occur in 2+ toxic texts."""
    features = F.explode(map_texts(all_features, "text", "array<bigint>")).alias(
        "feature"
    )
    toxic_counts_df = (
        train_df.filter("label = 1").select(features).groupBy("feature").count()
    )
    frequent_df = toxic_counts_df.filter("count >= 2").orderBy(
        F.desc("count"), "feature"
    )
    candidates, n_toxic = (
        x.to_numpy() for x in frequent_df.limit(MAX_CANDIDATES).toArrow().columns
    )
    n_nontoxic = _document_frequencies(train_df.filter("label = 0"), candidates)

    toxic_rate = n_toxic / (n_toxic + n_nontoxic)
    scores = n_toxic * np.log(toxic_rate / base_rate)
    scores += n_nontoxic * np.log(
        np.where(n_nontoxic, 1 - toxic_rate, 1) / (1 - base_rate)
    )
    eligible = np.flatnonzero(toxic_rate > base_rate)
    return candidates[
        eligible[np.argsort(-scores[eligible], kind="stable")[:limit]]
    ].tolist()


def _document_frequencies(df: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count the texts that contain each feature."""

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        feature_indices = extract_feature_indices(batch["text"], features).flatten()
        return np.bincount(feature_indices.to_numpy(), minlength=len(features))

    return sum_over_texts(df, count_features, features.shape)


def _counterfactual_penalty_matrix(
    train_df: DataFrame, vocabulary: list[int], identity_terms: Sequence[str]
) -> np.ndarray:
    """Return the matrix M such that w'Mw is the sum of squared logit differences over all swaps."""
    groups = [line.split() for line in identity_terms]
    swaps = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }
    shape = len(vocabulary), len(vocabulary)

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(shape)
        for pairs in batched(
            generate_counterfactual_pairs(batch["text"], swaps), PHRASES_PER_STEP
        ):
            pair_features = [
                extract_feature_indices(pa.array(x), vocabulary)
                for x in zip(*pairs, strict=True)
            ]
            for old, new in zip(
                *(map(set, x.to_pylist()) for x in pair_features), strict=True
            ):
                delta = [(i, 1) for i in old - new] + [(i, -1) for i in new - old]
                for (row, a), (column, b) in product(delta, delta):
                    total[row, column] += a * b
        return total

    return sum_over_texts(train_df, sum_outer_products, shape)


def _run_coordinate_descent(
    train_table: pa.Table, penalty_matrix: np.ndarray, sparsity: float, intercept: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss + sparsity * sum(w) + w'Cw / 2 over w >= 0, with C the penalty matrix."""
    labels = train_table["label"].to_numpy()
    feature_lists = train_table["places"].combine_chunks()
    feature_indices = feature_lists.flatten().to_numpy()
    weights = np.zeros(len(penalty_matrix))
    row_indices = parent_indices(list_lengths(feature_lists))
    split_points = np.cumsum(np.bincount(feature_indices, minlength=len(weights)))
    rows_by_feature = np.split(
        row_indices[np.argsort(feature_indices, kind="stable")], split_points
    )
    logits = np.full(len(labels), intercept)

    for _ in range(MAX_SWEEPS):
        previous_params = np.append(weights, intercept)
        probs = _sigmoid(logits)
        gradients = (
            np.bincount(feature_indices, (probs - labels)[row_indices], len(weights))
            + penalty_matrix @ weights
        )
        for i in np.flatnonzero((weights > 0) | (gradients < -sparsity)):
            rows = rows_by_feature[i]
            probs = _sigmoid(logits[rows])
            gradient = (
                (probs - labels[rows]).sum() + penalty_matrix[i] @ weights + sparsity
            )
            newton_step = -gradient / (
                probs @ (1 - probs) + penalty_matrix[i, i] + 1e-9
            )
            step = max(min(newton_step, 1), -1, -weights[i])
            weights[i] += step
            logits[rows] += step
        probs = _sigmoid(logits)
        step = float(
            np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1e-9), -1, 1)
        )
        intercept += step
        logits += step
        if np.abs(np.append(weights, intercept) - previous_params).max() < TOLERANCE:
            break
    return weights, intercept
