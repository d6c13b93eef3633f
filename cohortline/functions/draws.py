"""Deterministic pseudo-random numbers, generated by hashing a seed and key columns.

Unlike ``rand()``, they do not depend on row order or partitioning, so values are reproducible
across reruns, task retries and cluster sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, ln, pmod, sqrt, xxhash64

_UNIFORM_RESOLUTION = 2**52


def uniform_draw(seed: int | str, *key_cols: str) -> Column:
    """Draw from the uniform distribution on the open interval (0, 1)."""
    return (
        pmod(xxhash64(lit(str(seed)), *key_cols), lit(_UNIFORM_RESOLUTION)) + 0.5
    ) / _UNIFORM_RESOLUTION


def normal_draw(seed: int | str, *key_cols: str) -> Column:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * ln(uniform_draw(f"{seed}/radius", *key_cols)))
    return radius * cos(2 * math.pi * uniform_draw(f"{seed}/angle", *key_cols))
