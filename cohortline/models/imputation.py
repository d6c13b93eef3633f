"""Multiple imputation by chained equations (MICE), with pooling by Rubin's rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, isnull, lit, ln, zeroifnull

from cohortline.functions.draws import normal_draw, uniform_draw
from cohortline.functions.values import flag
from cohortline.models.fitting import FitResult, cross_products
from cohortline.models.kernels import ImputationStep, redraw_gaps
from cohortline.sources.scratch import replace_snapshot

COMPLETION_COLUMN = "completion"

_ROW_KEY = ("person_id", COMPLETION_COLUMN)
# Keeps the regressions solvable when a predictor is constant.
_RIDGE = 1e-3
# A prior worth one observation per slope, which stabilises draws for mostly missing variables.
_SLOPE_PRIOR = 1.0


@dataclass(frozen=True)
class NumericVariable:
    """A numeric variable imputed by Bayesian linear regression on the other variables."""

    name: str

    @property
    def columns(self) -> list[str]:
        """The variable's single column, which is null where the value is missing."""
        return [self.name]

    def noise(self, seed: str) -> list[Column]:
        """Return a seeded Gaussian noise column."""
        return [normal_draw(seed, *_ROW_KEY)]

    def draw_model(self, sums: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample the predictor coefficients and noise scale from the regression posterior.

        ``sums`` holds cross products of the intercept, other predictors and this variable, in
        that order.
        """
        prior = np.diag([_RIDGE] + [_SLOPE_PRIOR] * (len(sums) - 2))
        inverse = np.linalg.inv(sums[:-1, :-1] + prior)
        estimate = inverse @ sums[:-1, -1]
        residual_ss = max(sums[-1, -1] - estimate @ sums[:-1, -1], 0.0)
        sigma = np.sqrt(residual_ss / rng.chisquare(max(sums[0, 0] - len(estimate), 1)))
        error = np.linalg.cholesky(inverse) @ rng.standard_normal(len(estimate))
        return np.append(estimate + sigma * error, sigma)[None]


@dataclass(frozen=True)
class CategoricalVariable:
    """A categorical variable to impute, dummy-encoded with the first class as the reference.

    Imputation uses linear discriminant analysis and the Gumbel-max trick: the argmax of the
    log-probabilities plus Gumbel noise is an exact sample from the class distribution.
    """

    columns: Sequence[str]

    def noise(self, seed: str) -> list[Column]:
        """Return one seeded Gumbel noise column per class."""
        uniform = (
            uniform_draw(f"{seed}/{k}", *_ROW_KEY) for k in range(len(self.columns) + 1)
        )
        return [-ln(-ln(draw)) for draw in uniform]

    def draw_model(self, sums: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample class means and priors, and return predictor and noise coefficients per class.

        ``sums`` holds cross products of the intercept, other predictors and this variable's dummy
        columns, in that order.
        """
        products, dummy_sums = np.split(
            sums[:, : -len(self.columns)], [-len(self.columns)]
        )
        class_sums = np.vstack([products[0] - dummy_sums.sum(axis=0), dummy_sums])
        counts = class_sums[:, :1]
        totals = class_sums[:, 1:]
        cov = (
            products[1:, 1:] - totals.T @ (totals / np.maximum(counts, 1))
        ) / products[0, 0]
        cov += _RIDGE * np.eye(len(cov))
        # Add a pseudo-observation at the overall mean so that empty classes have a defined mean.
        means = (totals + products[0, 1:] / products[0, 0]) / (counts + 1)
        errors = rng.standard_normal(means.shape) @ np.linalg.cholesky(cov).T
        means += errors / np.sqrt(counts + 1)
        slopes = np.linalg.solve(cov, means.T).T
        priors = rng.dirichlet(counts[:, 0] + 0.5)
        intercepts = np.log(priors) - (slopes * means).sum(axis=1) / 2
        return np.column_stack([intercepts, slopes, np.eye(len(priors))])


Variable = NumericVariable | CategoricalVariable


def _run_imputation_sweep(
    imputed_df: DataFrame,
    predictor_cols: Sequence[str],
    incomplete_vars: Sequence[Variable],
    completions: int,
    rng: np.random.Generator,
) -> DataFrame:
    """Re-impute every missing value once, using ``predictor_cols``.

    A single pass fits all variables for all completions. Cross products are aggregated by
    missingness pattern, and each variable is fitted on the patterns in which it is observed.
    """
    terms = [name for name in imputed_df.columns if name not in (*_ROW_KEY, "gaps")]
    keys, sums = cross_products(
        imputed_df, terms, f"gaps * {completions} + {COMPLETION_COLUMN}"
    )
    patterns, completion_ids = np.divmod(keys, completions)
    steps, noise_cols = [], {}
    for bit, variable in enumerate(incomplete_vars):
        predictors = [name for name in predictor_cols if name not in variable.columns]
        indices = [terms.index(name) for name in (*predictors, *variable.columns)]
        is_observed = patterns >> bit & 1 == 0
        totals = (
            sums[is_observed & (completion_ids == i)].sum(axis=0)
            for i in range(completions)
        )
        models = [
            variable.draw_model(total[np.ix_(indices, indices)], rng)
            for total in totals
        ]
        draws = variable.noise(f"imputation/{rng.integers(2**62)}")
        noise = {f"noise_{bit}_{i}": draw for i, draw in enumerate(draws)}
        steps.append(
            ImputationStep(
                bit, [*predictors, *noise], variable.columns, np.array(models)
            )
        )
        noise_cols |= noise
    df = imputed_df.withColumns(noise_cols)
    return df.mapInArrow(partial(redraw_gaps, steps), df.schema).select(
        imputed_df.columns
    )


def impute_chained(
    df: DataFrame,
    complete_cols: Sequence[str],
    incomplete_vars: Sequence[Variable],
    completions: int,
    sweeps: int,
    seed: int,
) -> DataFrame:
    """Return ``completions`` numbered copies of each person's row, each imputed independently.

    Every variable needs at least one observed value. The first sweep uses only the complete
    columns as predictors, and later sweeps use all other columns. Each sweep is materialised.
    """
    incomplete_cols = [name for var in incomplete_vars for name in var.columns]
    null_bits = (
        flag(isnull(var.columns[0])) * 2**bit for bit, var in enumerate(incomplete_vars)
    )
    imputed_df = df.select(
        "person_id",
        explode(lit(list(range(completions)))).alias(COMPLETION_COLUMN),
        sum(null_bits, lit(0)).alias("gaps"),
        lit(1).alias("one"),
        *complete_cols,
        *(zeroifnull(name).cast("double").alias(name) for name in incomplete_cols),
    )
    rng = np.random.default_rng(seed)
    for sweep in range(sweeps if incomplete_vars else 0):
        predictors = ["one", *complete_cols, *(incomplete_cols if sweep else ())]
        next_df = _run_imputation_sweep(
            imputed_df, predictors, incomplete_vars, completions, rng
        )
        imputed_df = replace_snapshot(imputed_df, next_df, "completions")
    return imputed_df.drop("gaps", "one")


class PooledEstimates(NamedTuple):
    """Per-term estimate, standard error, 95% CI half-width and fraction of missing information."""

    estimate: np.ndarray
    standard_error: np.ndarray
    margin: np.ndarray
    missing_information: np.ndarray


def pool_estimates(fit: FitResult) -> PooledEstimates:
    """Pool the estimates from two or more imputed datasets using Rubin's rules."""
    completions = len(fit.coefficients)
    within_variance = fit.covariance.diagonal(axis1=1, axis2=2).mean(axis=0)
    between_variance = (1 + 1 / completions) * fit.coefficients.var(axis=0, ddof=1)
    missing_info = between_variance / (within_variance + between_variance)
    std_error = np.sqrt(within_variance + between_variance)
    # Approximate Student's t quantile with a series expansion in the inverse degrees of freedom.
    z = NormalDist().inv_cdf(0.975)
    inverse_dof = missing_info**2 / (completions - 1)
    t = (
        z
        + (z**3 + z) / 4 * inverse_dof
        + (5 * z**5 + 16 * z**3 + 3 * z) / 96 * inverse_dof**2
    )
    return PooledEstimates(
        fit.coefficients.mean(axis=0), std_error, t * std_error, missing_info
    )
