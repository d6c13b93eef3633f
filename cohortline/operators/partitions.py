"""Size shuffles by row count, so larger tables get more partitions rather than larger ones.

Spark sizes partitions by compressed bytes. Clinical records compress to a few bytes each, so a
single task would otherwise have to sort, aggregate or fan out many millions of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Session config (key, default) for the target number of rows per shuffle task.
TASK_ROWS_CONF = ("spark.cohortline.taskRows", "500000")


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int | None:
    """Return a partition count rounded up to a multiple of the core count, or None if one suffices."""
    required_partitions = num_rows / int(spark.conf.get(*TASK_ROWS_CONF))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        math.ceil(required_partitions / num_cores) * num_cores
        if required_partitions > 1
        else None
    )


def repartition_by_key(
    df: DataFrame, key: str, num_partitions: int | None
) -> DataFrame:
    """Hash-partition ``df`` by ``key``. If ``num_partitions`` is None, Spark chooses the count."""
    return (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )
