"""Brute-force versions of the models, to hold the jobs against."""

import numpy as np
import pandas as pd

from adfunnel.domain import CATEGORICAL_PROFILE_FIELDS, NUMERIC_PROFILE_FIELDS
from adfunnel.plans import shared_sql
from tests.support import run_sql_to_pandas


def ratings(data_dir: str, kind: str = "cate") -> pd.DataFrame:
    columns = f"user_id, {kind}_id AS item_id, rating::DOUBLE AS rating"
    statement = f"WITH {shared_sql.ratings(kind)} SELECT {columns} FROM {kind}_ratings"
    return run_sql_to_pandas(data_dir, statement)


def solve_factors(
    rated: pd.DataFrame,
    key: str,
    others: dict,
    penalty: float = 0.1,
    implicit: bool = False,
) -> dict:
    """One ridge regression per user or item."""
    other_key = "item_id" if key == "user_id" else "user_id"
    solved = {}
    for entity, own in rated.groupby(key):
        values = own.set_index(other_key).rating
        if implicit:
            values = values.reindex(list(others), fill_value=0.0)
        design, values = (
            np.array([others[other] for other in values.index]),
            values.to_numpy(),
        )
        weights = 1 + values if implicit else np.ones(len(values))
        targets = values > 0 if implicit else values
        counted = max(1, (values > 0).sum()) if implicit else len(values)
        matrix = design.T * weights @ design + penalty * counted * np.eye(
            design.shape[1]
        )
        solved[entity] = np.linalg.solve(matrix, design.T @ (weights * targets))
    return solved


def fit_als(
    rated: pd.DataFrame, items: dict, iterations: int, **options
) -> tuple[dict, dict]:
    for _ in range(iterations):
        users = solve_factors(rated, "user_id", items, **options)
        items = solve_factors(rated, "item_id", users, **options)
    return users, items


def errors_and_objective(
    rated: pd.DataFrame, users: dict, items: dict
) -> tuple[np.ndarray, float]:
    left = np.array([users[user] for user in rated.user_id], dtype=float)
    right = np.array([items[item] for item in rated.item_id], dtype=float)
    errors = rated.rating.to_numpy() - (left * right).sum(axis=1)
    return errors, (errors**2).sum() + 0.1 * ((left**2).sum() + (right**2).sum())


def root_mean_square(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def load_samples(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The click model's samples, and their features with a column per slot name."""
    rows = run_sql_to_pandas(data_dir, f"WITH {shared_sql.SAMPLES} FROM samples")
    labels = (
        rows[list(CATEGORICAL_PROFILE_FIELDS)]
        .fillna(-1)
        .astype(int)
        .astype(str)
        .assign(pid=rows.pid)
    )
    features = rows[["price", *NUMERIC_PROFILE_FIELDS]].join(
        pd.get_dummies(labels, prefix_sep="=")
    )
    return rows, features.astype(float)


def fit_logits(
    features: pd.DataFrame, clicks: pd.Series, train: pd.Series, penalty: float = 0.0
):
    """Every row's logit under the fully converged logistic regression on the training rows."""
    spread = features[train].std()
    scaled = ((features - features[train].mean()) / spread).loc[:, spread > 0]
    design = np.column_stack([np.ones(len(scaled)), scaled])
    seen = design[train]
    labels = clicks[train].to_numpy()
    ridge = penalty * np.diag([0.0] + [1.0] * scaled.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        chance = probability(seen @ weights)
        gradient = seen.T @ (chance - labels) / len(seen) + ridge @ weights
        curvature = seen.T * (chance * (1 - chance)) @ seen / len(seen) + ridge
        step = np.linalg.lstsq(curvature, gradient, rcond=1e-12)[0]
        tries = [weights - step / 2**halvings for halvings in range(20)]
        weights = min(
            tries, key=lambda w: log_loss(seen @ w, labels) + w @ ridge @ w / 2
        )
    return pd.Series(design @ weights, features.index)


def probability(logits):
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits, clicks) -> float:
    return float(np.mean(np.logaddexp(0, logits) - clicks * logits))


def auc(logits, clicks) -> float:
    logits = np.asarray(logits)
    clicks = np.asarray(clicks)
    leads = logits[clicks == 1, None] - logits[None, clicks == 0]
    return float(np.mean(np.sign(leads) + 1) / 2)
