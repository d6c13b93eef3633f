"""Test the generic operators against brute-force references and on skewed data."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, count, row_number, spark_partition_id, when

from cohortline.operators import joins, ordering
from cohortline.operators.infections import split_into_episodes
from cohortline.operators.persons import dedupe_persons, sample_persons
from cohortline.operators.rows import create_literal_df
from cohortline.operators.visits import merge_overlapping_stays
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)
from tests.records import INDEX_DATE, day

MULTI_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
few_examples = hypothesis.settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture
def skewed(spark):
    """Return 24,000 rows, one third with key 7 and one third with a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(24_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    right_df = create_literal_df(
        spark, [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key long, tag string"
    )
    with settings(
        spark, MULTI_PARTITION_SETTINGS | {joins.HOT_KEY_ROWS_CONF[0]: "500"}
    ):
        assert dict(zip(*joins.find_hot_keys(skewed, "key").to_pydict().values())) == {
            7: 17,
            None: 16,
        }
        assert_same_rows(
            joins.salted_join(skewed, right_df, "key", how),
            skewed.join(right_df, "key", how),
        )


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed):
    conf = {joins.HOT_KEY_ROWS_CONF[0]: "500", "spark.sql.shuffle.partitions": "32"}
    with settings(spark, MULTI_PARTITION_SETTINGS | conf):
        joined_df = joins.salted_join(
            skewed.coalesce(1), spark.range(100).toDF("key"), "key", "left"
        )
        partition_sizes = Counter(
            joined_df.select(spark_partition_id()).toArrow()[0].to_pylist()
        )
    assert max(partition_sizes.values()) < 3000


def test_salting_covers_all_hot_keys_and_streaming_input(spark):
    facts_df = spark.range(6000).withColumn("key", col("id") % 2000)
    with settings(spark, {joins.HOT_KEY_ROWS_CONF[0]: "2"}):
        assert joins.find_hot_keys(facts_df, "key").num_rows == 2000
    stream_df = spark.readStream.format("rate").load().withColumnRenamed("value", "key")
    assert "_salt" in get_physical_plan(
        joins.salted_join(stream_df, facts_df, "key", "inner")
    )


@pytest.mark.parametrize("limit", ["0", "50", "1000"])
def test_key_set_matches_semi_and_anti_joins_and_limits_prefilter_false_positives(
    spark, skewed, limit
):
    keys_df = spark.range(7, 900, 3).toDF("key")
    with settings(
        spark, MULTI_PARTITION_SETTINGS | {joins.BROADCAST_ROWS_CONF[0]: limit}
    ):
        key_set = joins.KeySet.of(keys_df)
        assert_same_rows(key_set.keep(skewed), skewed.join(keys_df, "key", "left_semi"))
        assert_same_rows(key_set.drop(skewed), skewed.join(keys_df, "key", "left_anti"))
        assert count_shuffled_rows(key_set.narrow(skewed)) == 0
        assert key_set.narrow(skewed).where("key > 900").count() < (
            8000 if limit == "0" else 1000
        )


@pytest.mark.parametrize(
    ("copies", "limit", "broadcast"),
    [(1, 4, True), (1, 3, False), (5000, 20_000, True), (5000, 19_999, False)],
)
def test_lookup_respects_broadcast_limit_with_identical_results(
    spark, copies, limit, broadcast
):
    facts_df = create_literal_df(spark, [(1,), (2,), (3,), (None,)], "code long")
    lookup_rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "a")] * copies
    with settings(
        spark, MULTI_PARTITION_SETTINGS | {joins.BROADCAST_ROWS_CONF[0]: str(limit)}
    ):
        lookup = joins.Lookup.of(
            create_literal_df(spark, lookup_rows, "id long, name string")
        )
        tagged_df = lookup.tag(facts_df, "code")
        assert ("Broadcast" in get_physical_plan(tagged_df)) == broadcast
        assert Counter(map(tuple, tagged_df.collect())) == Counter(
            [(1, "a"), (1, "b"), (2, None)]
        )
        flagged_df = lookup.having("name", "a").mark(facts_df, "code", "listed")
        assert dict(flagged_df.collect()) == {1: 1, 2: 0, 3: 0, None: 0}
        assert sorted(lookup.keep(facts_df, "code").collect()) == [(1,), (2,)]
        assert lookup.having("name", "unknown").keep(facts_df, "code").isEmpty()


def test_row_numbers_across_partitions_match_window_function(spark, skewed):
    key_window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(key_window.orderBy("id")).cast("long"),
            "group_size": count("*").over(key_window),
        }
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        assert_same_rows(ordering.add_row_numbers(skewed, ["key"], ["id"]), expected_df)


@few_examples
@hypothesis.given(
    st.lists(
        st.tuples(st.sampled_from(["a", "a", "b", None]), st.integers(-40, 40)),
        min_size=20,
    ),
    st.sampled_from([0.01, 0.25, 0.5, 0.7, 0.9]),
)
def test_quantiles_across_partitions_are_exact(spark, rows, probability):
    expected = {}
    for group in {group for group, _ in rows}:
        values = sorted(value for row_group, value in rows if row_group == group)
        expected[group] = values[
            math.ceil(Fraction(str(probability)) * len(values)) - 1
        ]
    counts_df = (
        create_literal_df(spark, rows, "g string, v int").groupBy("g", "v").count()
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        cumulative_df = ordering.add_running_totals(counts_df, ["g"], ["v"], "count")
        assert (
            dict(
                cumulative_df.groupBy("g")
                .agg(ordering.quantile("v", probability))
                .collect()
            )
            == expected
        )


@few_examples
@hypothesis.given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(-2, 8)), min_size=5)
)
def test_overlapping_stays_are_merged_transitively(spark, stays):
    groups: list[tuple[set[int], int]] = []
    for start, nights in {stay for stay in stays if stay[1] >= 0}:
        days = set(range(start, start + nights + 1))
        overlapping = [group for group in groups if group[0] & days]
        merged_group = days.union(*(other for other, _ in overlapping)), 1 + sum(
            n for _, n in overlapping
        )
        groups = [group for group in groups if group not in overlapping] + [
            merged_group
        ]
    visits_df = create_literal_df(
        spark,
        [(1, day(start), day(start + nights)) for start, nights in stays],
        "person_id long, macrovisit_start_date date, macrovisit_end_date date",
    )
    actual = (
        merge_overlapping_stays(visits_df)
        .select("stay_start", "stay_end", "stays")
        .collect()
    )
    assert sorted(actual) == sorted(
        (day(min(days)), day(max(days)), n) for days, n in groups
    )


def test_episode_wait_period_counts_from_episode_start_not_last_test(spark):
    index_df = create_literal_df(
        spark, [(1, INDEX_DATE), (2, INDEX_DATE)], "person_id long, index_date date"
    )
    test_rows = [(1, day(day_offset)) for day_offset in (30, 60, 60, 61, 121, 122)]
    tests_df = create_literal_df(spark, test_rows, "person_id long, date date")
    assert sorted(split_into_episodes(index_df, tests_df, wait_days=60).collect()) == [
        (1, 1, day(0), 2, day(60)),
        (1, 2, day(61), 2, day(121)),
        (1, 3, day(122), 1, day(122)),
        (2, 1, day(0), 0, None),
    ]


def test_sampling_depends_only_on_seed_and_person_id(spark):
    persons_df = spark.range(20_000).toDF("person_id")

    def sample_ids(df, fraction, seed=111) -> set[int]:
        return set(sample_persons(df, fraction, seed).toArrow()[0].to_pylist())

    ten_percent_ids = sample_ids(persons_df, 0.1)
    assert len(ten_percent_ids) == pytest.approx(2000, abs=170)
    assert ten_percent_ids == sample_ids(
        persons_df.union(persons_df).repartition(5), 0.1
    )
    assert (
        ten_percent_ids
        < sample_ids(persons_df, 0.2)
        < sample_ids(persons_df, 1.0)
        == set(range(20_000))
    )
    assert ten_percent_ids != sample_ids(persons_df, 0.1, seed=112)


def test_dedupe_persons_keeps_first_row_in_sort_order(spark):
    rows = [(1, None, 1), (1, 1990, 2), (1, 1980, 3)]
    persons_df = create_literal_df(spark, rows, "person_id long, year int, month int")
    assert dedupe_persons(persons_df, "year", "month").collect() == [(1, 1980, 3)]
