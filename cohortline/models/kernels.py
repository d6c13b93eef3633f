"""NumPy kernels that executors apply to each Arrow batch of a model's input.

This module is pickled by value and shipped with the tasks, so executors do not need the package
installed. It must not import the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Kernel = Callable[[int, np.ndarray], np.ndarray]
Batches = Iterator[pa.RecordBatch]


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in batch.columns]).astype(
        float
    )


def partial_sums(kernel: Kernel, batches: Batches) -> Batches:
    """Group by the first column and yield flattened sums of ``kernel`` over the other columns."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = _batch_to_matrix(batch.sort_by(batch.column_names[0]))
        keys, offsets = np.unique(rows[:, 0].astype(int), return_index=True)
        for key, group in zip(keys.tolist(), np.split(rows[:, 1:], offsets[1:])):
            totals[key] = totals.get(key, 0) + kernel(key, group).ravel()
    if totals:
        yield pa.record_batch({"key": list(totals), "sums": list(totals.values())})


def cross_products(_key: int, rows: np.ndarray) -> np.ndarray:
    """Return the cross-product (Gram) matrix of the columns."""
    return rows.T @ rows


def logistic_terms(
    coefficients: np.ndarray, model: int, rows: np.ndarray
) -> np.ndarray:
    """Compute the logistic likelihood terms for rows of (count, events, 1, terms).

    The result holds the information matrix, then a gradient column, with the log-likelihood in
    the top-right entry.
    """
    count = rows[:, 0]
    events = rows[:, 1]
    design = rows[:, 2:]
    logit = design @ coefficients[model]
    normalizer = np.logaddexp(0, logit)
    probability = np.exp(logit - normalizer)
    weighted_design = design * (count * probability * (1 - probability))[:, None]
    residual = events - count * probability
    log_likelihood = events * logit - count * normalizer
    return design.T @ np.column_stack([weighted_design, residual, log_likelihood])


def hazard_terms(coefficients: np.ndarray, _day: int, rows: np.ndarray) -> np.ndarray:
    """Compute the Cox likelihood terms for rows of (count, deaths, 1, terms).

    The result holds the hazard-weighted cross products, then a column of sums over death events.
    """
    count = rows[:, 0]
    deaths = rows[:, 1]
    design = rows[:, 2:]
    hazard = count * np.exp(design[:, 1:] @ coefficients)
    return design.T @ np.column_stack([design * hazard[:, None], deaths])


class ImputationStep(NamedTuple):
    """Specification for imputing ``targets`` in rows whose ``gaps`` bitmask has ``bit`` set.

    ``models[completion]`` maps the ``inputs`` (predictors and noise) to scores. A single score is
    the imputed value. With multiple scores, the highest selects the class to dummy-encode.
    """

    bit: int
    inputs: Sequence[str]
    targets: Sequence[str]
    models: np.ndarray


def redraw_gaps(steps: Sequence[ImputationStep], batches: Batches) -> Batches:
    """Apply the imputation steps in order, each using the values imputed by earlier steps."""
    for batch in batches:
        columns = {name: np.array(batch[name]) for name in batch.column_names}
        for bit, inputs, targets, models in steps:
            for completion, model in enumerate(models):
                mask = (columns["gaps"] >> bit & 1 == 1) & (
                    columns["completion"] == completion
                )
                draws = model @ np.array([columns[name][mask] for name in inputs])
                if len(model) > 1:
                    draws = np.eye(len(model))[1:, draws.argmax(axis=0)]
                for name, values in zip(targets, draws):
                    columns[name][mask] = values
        yield pa.record_batch(columns)
