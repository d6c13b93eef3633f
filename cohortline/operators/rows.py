"""Generic helpers to union, aggregate and reshape DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, so that Spark knows its size and starts no Python workers."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build an expression that explodes each row into one row per record, with keys as columns."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in records
    )
    return inline(array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine the columns of summaries with one row per key. Unlike in a join, null keys match."""
    unioned = union_by_name(summaries)
    aggregates = (
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    )
    return unioned.groupBy(*keys).agg(*aggregates)


def get_first_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order_by`` columns of its first row (ascending, nulls last)."""
    sort_fields = (
        field
        for name in order_by
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    )
    first_rows = df.groupBy(key).agg(F.min(struct(*sort_fields)).alias("row"))
    return first_rows.select(key, *(f"row.{name}" for name in order_by))


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``values`` to long format, with one row per non-null entry, labelled by its key.

    Unlike ``unpivot``, this preserves partitioning, so a later grouping by person needs no shuffle.
    """
    entries = posexplode(array(*values.values())).alias("position", value_name)
    label = get(array(*map(lit, values)), "position").alias(var_name)
    long_df = df.select(*id_cols, entries).where(col(value_name).isNotNull())
    return long_df.select(*id_cols, label, value_name)


def collect_date_sets(**days: DataFrame) -> DataFrame:
    """Collect each person's distinct dates into one array per named (person_id, date) table.

    The sets are combined map-side, and their size is bounded by the number of calendar days.
    """
    unioned = union_by_name(
        df.select("person_id", col("date").alias(name)) for name, df in days.items()
    )
    return unioned.groupBy("person_id").agg(
        *(collect_set(name).alias(name) for name in days)
    )
