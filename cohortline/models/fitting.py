"""Regression fitting from aggregated cross products, with one Spark job per iteration.

Newton's method converges to the exact optimum in a few iterations and provides the coefficient
covariance needed for pooling. MLlib's regularised solver does neither, and MLlib has no Cox model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, lit, posexplode

from cohortline.models import kernels
from cohortline.sources.scratch import snapshot

MAX_NEWTON_ITERATIONS = 100
_STEP_TOLERANCE = 1e-5


class Likelihood(NamedTuple):
    """Log-likelihood, gradient and information matrix, indexed by model on the first axis."""

    value: np.ndarray
    gradient: np.ndarray
    information: np.ndarray


class FitResult(NamedTuple):
    """Coefficients and their covariance matrix, indexed by model on the first axis."""

    coefficients: np.ndarray
    covariance: np.ndarray


def sum_by_key(
    df: DataFrame, kernel: kernels.Kernel, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Group by the first column and return the sorted keys and the sum of ``kernel`` per key.

    All columns must be numeric and non-null, and the key must have low cardinality. Each task
    emits one partial matrix per key, and these are summed after a shuffle.
    """
    partials = df.mapInArrow(
        partial(kernels.partial_sums, kernel), "key long, sums array<double>"
    )
    totals = (
        partials.select("key", posexplode("sums").alias("place", "part"))
        .groupBy("key", "place")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by([("key", "ascending"), ("place", "ascending")])
    )
    return np.unique(totals["key"].to_numpy()), totals["total"].to_numpy().reshape(
        -1, *shape
    )


def cross_products(
    df: DataFrame, terms: Sequence[str], by: str
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cross-product matrices of the SQL ``terms``, grouped by the SQL expression ``by``."""
    design_df = df.selectExpr(by, *terms).toDF(
        "key", *(f"x{i}" for i in range(len(terms)))
    )
    return sum_by_key(design_df, kernels.cross_products, (len(terms), len(terms)))


def linear_predictor(coefficients: np.ndarray, terms: Sequence[str]) -> Column:
    """Return the intercept plus the sum of each SQL term times its coefficient."""
    products = (
        f"{value!r}D * ({term})"
        for value, term in zip(coefficients.tolist(), (1, *terms))
    )
    return expr(" + ".join(products))


def maximize_likelihood(
    evaluate: Callable[[np.ndarray], Likelihood],
    initial_guess: np.ndarray,
    penalty: np.ndarray,
) -> FitResult:
    """Maximise concave, L2-penalised log-likelihoods using Newton's method with step halving.

    The penalty term is half the ``penalty``-weighted sum of squared coefficients.
    """
    best = initial_guess
    best_objective = -np.inf
    step = np.zeros_like(initial_guess)
    for _ in range(MAX_NEWTON_ITERATIONS):
        candidate = best + step
        likelihood = evaluate(candidate)
        objective = likelihood.value.sum() - (penalty * candidate**2).sum() / 2
        if not np.isfinite(objective) or objective < best_objective - 1e-10 * abs(
            best_objective
        ):
            step = step / 2
            continue
        best, best_objective = candidate, objective
        covariance = np.linalg.inv(likelihood.information + np.diag(penalty))
        step = np.einsum("mij,mj->mi", covariance, likelihood.gradient - penalty * best)
        if np.abs(step).max() < _STEP_TOLERANCE:
            # Round for reproducibility: the trailing digits depend on summation order.
            return FitResult((best + step).round(10), covariance)
    raise ArithmeticError(
        f"the fit has not converged after {MAX_NEWTON_ITERATIONS} passes"
    )


def _count_patterns(
    df: DataFrame, key: str, event: str, terms: Sequence[str]
) -> DataFrame:
    """Aggregate to one (key, count, events, 1, terms) row per key and covariate pattern.

    The result is materialised for reuse across iterations. With discrete terms, its size and
    therefore the cost of an iteration are bounded regardless of cohort size.
    """
    design_cols = [f"x{i}" for i in range(len(terms) + 1)]
    design_df = df.selectExpr(key, event, "1", *terms).toDF(
        "key", "event", *design_cols
    )
    counts_df = design_df.groupBy("key", *design_cols).agg(
        count("*").alias("count"), F.sum("event").alias("events")
    )
    return snapshot(
        counts_df.select("key", "count", "events", *design_cols), "patterns"
    )


def fit_logistic(
    df: DataFrame, label: str, terms: Sequence[str], ridge: float, model: str = "0"
) -> FitResult | None:
    """Fit ridge logistic regressions of a binary ``label`` on the SQL ``terms``.

    The intercept is not penalised. ``model`` is a SQL expression for each row's zero-based model
    index; all models are fitted in the same Spark jobs. Returns None if the input is empty or
    any model has only one label class.
    """
    patterns_df = _count_patterns(df, model, label, terms)
    event_rates = (
        patterns_df.groupBy("key").agg(F.sum("events") / F.sum("count")).collect()
    )
    event_rates = np.array([rate for _, rate in sorted(event_rates)])
    if not len(event_rates) or np.isin(event_rates, (0, 1)).any():
        return None
    num_cols = len(terms) + 1

    def evaluate(coefficients: np.ndarray) -> Likelihood:
        kernel = partial(kernels.logistic_terms, coefficients)
        _, sums = sum_by_key(patterns_df, kernel, (num_cols, num_cols + 2))
        return Likelihood(sums[:, 0, -1], sums[:, :, -2], sums[:, :, :-2])

    initial_guess = np.zeros((len(event_rates), num_cols))
    initial_guess[:, 0] = np.log(event_rates / (1 - event_rates))
    return maximize_likelihood(
        evaluate, initial_guess, np.array([0.0] + [ridge] * len(terms))
    )


def probability(fit: FitResult | None, terms: Sequence[str]) -> Column:
    """Return the predicted probability from a single logistic model, or null if ``fit`` is None."""
    if fit is None:
        return lit(None).cast("double")
    return 1 / (1 + exp(-linear_predictor(fit.coefficients[0], terms)))


def fit_cox(follow_up_df: DataFrame, terms: Sequence[str], ridge: float) -> FitResult:
    """Fit a Cox model with event ``died``, duration ``follow_up_days`` and Breslow tie handling.

    Each iteration sums the weighted terms per exit day. Risk sets are cumulative sums over those
    days, whose number is bounded by the study length.
    """
    patterns_df = _count_patterns(follow_up_df, "-follow_up_days", "died", terms)
    num_cols = len(terms) + 1

    def evaluate(coefficients: np.ndarray) -> Likelihood:
        kernel = partial(kernels.hazard_terms, coefficients[0])
        _, daily_sums_desc = sum_by_key(patterns_df, kernel, (num_cols, num_cols + 1))
        has_deaths = daily_sums_desc[:, 0, -1] > 0
        deaths = daily_sums_desc[has_deaths, 0, -1]
        risk_set_sums = daily_sums_desc[:, :, :-1].cumsum(axis=0)[has_deaths]
        moments = risk_set_sums / risk_set_sums[:, :1, :1]
        means = moments[:, 0, 1:]
        covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        event_term_sums = daily_sums_desc[:, 1:, -1].sum(axis=0)
        return Likelihood(
            coefficients @ event_term_sums - deaths @ np.log(risk_set_sums[:, 0, 0]),
            (event_term_sums - deaths @ means)[None],
            np.tensordot(deaths, covariances, axes=1)[None],
        )

    return maximize_likelihood(
        evaluate, np.zeros((1, len(terms))), np.full(len(terms), ridge)
    )
