"""Running totals, row numbers and exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cohortline.sources.scratch import snapshot

RUNNING_TOTAL = "running_total"
GROUP_TOTAL = "group_total"


def add_local_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column | str,
) -> DataFrame:
    """Add ``running_total`` (including the current row) and ``group_total``.

    Each group is processed by a single task. Use this when group size is bounded by the calendar
    or a fixed list, and :func:`add_running_totals` otherwise.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            RUNNING_TOTAL: F.sum(weight).over(running_window),
            GROUP_TOTAL: F.sum(weight).over(full_window),
        }
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column | str,
) -> DataFrame:
    """Like :func:`add_local_running_totals`, but distribute large groups across tasks.

    Rows are split into evenly sized range partitions and summed within each. Groups that span
    partitions are then offset by their subtotals from the other partitions. Only a partition's
    first and last groups can cross a boundary, so there are at most two offset rows per partition.
    ``order_by`` should be unique within a group, since tied rows stay in the same partition.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    snapshot_df = snapshot(partitioned_df, "slices").withColumn(
        "_group", struct(*group_by)
    )

    subtotals = snapshot_df.groupBy("_slice", "_group").agg(F.sum(weight).alias("part"))
    offsets = (
        add_local_running_totals(subtotals, ["_group"], ["_slice"], "part")
        .select(
            "_slice",
            "_group",
            (col(RUNNING_TOTAL) - col("part")).alias("_before"),
            (col(GROUP_TOTAL) - col("part")).alias("_elsewhere"),
        )
        .where("_before != 0 OR _elsewhere != 0")
    )
    local_totals = add_local_running_totals(
        snapshot_df, ["_slice", *group_by], order_by, weight
    )
    return local_totals.join(broadcast(offsets), ["_slice", "_group"], "left").select(
        *df.columns,
        (col(RUNNING_TOTAL) + zeroifnull("_before")).alias(RUNNING_TOTAL),
        (col(GROUP_TOTAL) + zeroifnull("_elsewhere")).alias(GROUP_TOTAL),
    )


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` (the 1-based row number within each group) and ``group_size``."""
    numbered_df = add_running_totals(df, group_by, order_by, lit(1))
    return numbered_df.withColumnsRenamed(
        {RUNNING_TOTAL: "position", GROUP_TOTAL: "group_size"}
    )


def quantile(value_column: str, probability: float) -> Column:
    """Return an aggregate that selects the value at rank ceil(probability * n) from running counts."""
    fraction = Fraction(str(probability))
    reaches_rank = (
        col(RUNNING_TOTAL) * fraction.denominator
        >= col(GROUP_TOTAL) * fraction.numerator
    )
    return F.min(when(reaches_rank, col(value_column)))
