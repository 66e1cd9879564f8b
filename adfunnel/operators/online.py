"""Online learning for the click model, using only new impressions.

Alongside its weights the learner keeps ``evidence``: the Hessian of the log loss accumulated over
the impressions seen so far. Each batch applies a Newton step, which is smaller where that Hessian
is large (a Laplace approximation, as in Chapelle and Li, 2011). No learning rate or feature
scaling is needed, and old evidence decays exponentially so that the model can track drift.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.literals import literal
from adfunnel.functions.numbers import dot, log_loss_sum
from adfunnel.kernels.arrays import to_matrix
from adfunnel.kernels.least_squares import build_normal_equations
from adfunnel.operators.click_model import ClickModel
from adfunnel.operators.matrices import sum_over_batches

# The prior standard deviation of each weight is 1 / sqrt(PRIOR_PRECISION).
PRIOR_PRECISION = 25.0
# Newton step fractions for the line search. Including 0 ensures a batch's loss never increases.
STEP_SIZES = (0.0, *(2.0**-exponent for exponent in range(0, 16, 2)))


@dataclass(frozen=True)
class OnlineUpdate:
    """The updated model and accumulated Hessian, with the batch's log loss before and after."""

    model: ClickModel
    evidence: np.ndarray
    n_rows: int = 0
    log_loss_before: float | None = None
    log_loss_after: float | None = None


def initial_state(model: ClickModel) -> OnlineUpdate:
    """Return the learner state before the first batch."""
    return OnlineUpdate(model, np.zeros((len(model.weights) + 1,) * 2))


def update_model(
    cells: DataFrame, model: ClickModel, evidence: np.ndarray, half_life: int
) -> OnlineUpdate:
    """Train on a batch of cells. ``evidence`` decays by half every ``half_life`` impressions."""
    n_rows = cells.agg(F.sum("n_rows")).first()[0]
    if not n_rows:
        return OnlineUpdate(model, evidence)
    hessian, negative_gradient = _hessian_and_negative_gradient(cells, model)
    evidence = evidence * 0.5 ** (n_rows / half_life)
    precision = evidence + PRIOR_PRECISION * np.eye(len(evidence))
    step = np.linalg.solve(precision + hessian, negative_gradient)

    vectors = model.with_logit(cells).withColumn("vector", _feature_vector(model))
    logit_deltas = vectors.withColumn(
        "change", dot("vector", literal(step.tolist()), len(step))
    )
    loss_sums = [
        F.sum(log_loss_sum(f"logit + {literal(size)} * change")) for size in STEP_SIZES
    ]
    losses = np.array(logit_deltas.agg(*loss_sums).first())
    best = np.argmin(losses + 0.5 * np.square(STEP_SIZES) * (step @ precision @ step))

    updated = _with_coefficients(
        model, np.array([model.intercept, *model.weights]) + STEP_SIZES[best] * step
    )
    return OnlineUpdate(
        replace(updated, model_id=model.model_id + 1),
        evidence + hessian,
        n_rows,
        float(losses[0] / n_rows),
        float(losses[best] / n_rows),
    )


def _feature_vector(model: ClickModel) -> Column:
    """Prepend the intercept term to the vector. Rare labels have no slot and are not updated."""
    return F.array_prepend(model.layout.vector(), 1.0)


def _with_coefficients(model: ClickModel, coefficients: np.ndarray) -> ClickModel:
    """Return a copy of the model with the given coefficients, intercept first."""
    intercept, *weights = coefficients.tolist()
    return replace(model, intercept=intercept, weights=tuple(weights))


def _hessian_and_negative_gradient(
    cells: DataFrame, model: ClickModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Hessian and negative gradient of the batch's log loss."""

    def build_batch_equations(batch):
        n_rows = batch["n_rows"].to_numpy()
        probability = batch["probability"].to_numpy()
        residuals = batch["n_clicks"].to_numpy() - n_rows * probability
        variances = n_rows * probability * (1 - probability)
        return build_normal_equations(to_matrix(batch["vector"]), residuals, variances)

    n_params = len(model.weights) + 1
    vector = _feature_vector(model).alias("vector")
    scored = model.with_probability(cells).select(
        vector, "probability", "n_rows", "n_clicks"
    )
    equations = sum_over_batches(
        scored, build_batch_equations, (n_params, n_params + 1)
    )
    return equations[:, :-1], equations[:, -1]
