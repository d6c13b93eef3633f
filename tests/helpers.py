"""Helpers to compare results, inspect plans and files, and inject failures."""

from __future__ import annotations

import io
import math
from contextlib import contextmanager, redirect_stdout
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortline.definitions import load_definition


def run_sql(input_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(input_dir: str | Path, name: str) -> pa.Table:
    """Run the SQL definition ``name`` against the tables in ``input_dir``."""
    return run_sql(input_dir, load_definition(name))


def _in_order(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point noise cannot reorder the rows."""
    sortable = (field for field in table.schema if not pa.types.is_nested(field.type))
    fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), actual.column_names
    expected = expected.select(actual.column_names)
    for left, right in zip(actual.schema, expected.schema):
        assert (
            left.type.id == right.type.id
        ), f"{left.name} is {left.type}, not {right.type}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _in_order(actual), _in_order(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            for i, (left, right) in enumerate(pairs):
                assert _values_equal(
                    left, right
                ), f"{name} is not {right}: {actual[i:][:1].to_pylist()}"


def assert_rows(df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = df.toArrow()
    records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected_rows
    ]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by a single or composite key, which must be unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{keys} repeat"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def list_data_files(directory: str) -> set[str]:
    """List the Parquet part files under a directory. Spark never reuses a file name."""
    return {str(path) for path in Path(directory).rglob("part-*.parquet")}


@contextmanager
def failing(owner: type, method: str, seen_as: type[Exception] = OSError):
    """Patch a method to simulate a node failure and assert that the block raises ``seen_as``."""
    with mock.patch.object(owner, method, side_effect=OSError("simulated stop")):
        with pytest.raises(seen_as, match="simulated stop"):
            yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
