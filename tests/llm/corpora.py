"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n",
    "one",
    "ONE",
    "two\u00a0words joined\u2003by other\u0085spaces",
    "É é İ ß \U0001f600 \x00 a\x00",
    "again " * 30_000,
    "x" * 200_000,
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the plan as a local relation."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names to test for column name collisions."""
    return df.withColumns({name: lit("unrelated") for name in names})


def lower_ascii(text: str) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return text.translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words of three to twelve letters. Duplicates are rare."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 12))) for _ in range(count)]


def assert_no_python_or_cross_join(plan: str) -> None:
    """Assert that the plan has no Python operators, Cartesian products or nested loop joins."""
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
