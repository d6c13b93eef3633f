"""Skew-tolerant aggregations, lookup joins and connected components."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cohortline.sources.scratch import snapshot, replace_snapshot


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def aggregate_by_key(df: DataFrame, key_col: str, *aggregates: Column) -> DataFrame:
    """Compute a row count (``rows``) and the aggregates per key, for joining back to the input.

    Adaptive query execution only splits a skewed join key across tasks if both sides are shuffled
    for that join. The key is therefore returned as a new expression, which prevents the join from
    reusing this aggregation's partitioning.
    """
    grouped = df.groupBy(key_col).agg(count("*").alias("rows"), *aggregates)
    return grouped.withColumn(key_col, when(col("rows") > 0, col(key_col)))


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) lookup table with unique keys, adding values as ``output_col``."""
    key_col = temp_column_name()
    value_col = temp_column_name()
    joined = df.join(
        lookup_df.toDF(key_col, value_col), join_key == col(key_col), "left"
    )
    return joined.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component`` (lowest reachable ID).

    The root of each component is omitted from the output. Alternates large-star and small-star
    steps (Kiveris et al., 2014) until only stars remain, which takes a logarithmic number of passes.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges = snapshot(edges.where("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = replace_snapshot(
            edges, _small_star(_large_star(edges)).distinct(), "edges"
        )
    return edges.toDF("node", "component")


def _find_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "high", F.min("low").alias("parent")).drop("rows")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(
        _find_parents(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    joined = edges.join(_find_parents(edges), "high")
    return joined.select(child.alias("high"), col("parent").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").count() == 0
