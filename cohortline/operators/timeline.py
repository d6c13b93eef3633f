"""Patient-day fact table: merges all domains and flags each day relative to the index date."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from cohortline.columns import (
    COHORT_DATES,
    DEATH_FLAG,
    DEATH_IN_WINDOW,
    EVIDENCE_GRADES,
    IN_ANY_STAY,
    PERSON_DAY,
    quoted,
)
from cohortline.config import StudyConfig
from cohortline.functions.dates import in_death_window, in_first_stay, is_plausible_date
from cohortline.functions.values import flag
from cohortline.operators.partitions import repartition_by_key
from cohortline.operators.rows import explode_records, union_by_name
from cohortline.operators.visits import STAY_END, STAY_START, VISIT_DATE
from cohortline.sources.schemas import get_extra_columns

POSITIVE_TEST = "pcr_ag_pos"
_RECORDED = "_recorded"
_STAY_REACH = "_stay_reach"
_LAST_POSITIVE = "_last_positive"

# Maps each fact column name to the expression that extracts it from the packed structs.
FactColumns = dict[str, Column]


def prepared_days(domain_days: DataFrame) -> DataFrame:
    """Return the prepared daily rows without ``source_table``, using ``fact_date`` as ``date``."""
    return domain_days.drop("source_table", "date").withColumnRenamed(
        "fact_date", "date"
    )


def visit_days(visits: DataFrame) -> DataFrame:
    """Return (person_id, date) for every visit, including those with null or implausible dates."""
    return visits.select("person_id", col(VISIT_DATE).alias("date"))


def plausible_deaths(deaths: DataFrame, config: StudyConfig) -> DataFrame:
    """Return plausibly dated deaths as (person_id, date, covid_patient_death) and extra columns."""
    plausible = deaths.where(
        is_plausible_date("death_date", "data_extraction_date", config)
    )
    return plausible.drop("data_extraction_date", "date").withColumnRenamed(
        "death_date", "date"
    )


def repartition_by_person_day(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition by person and day, or defer to Spark if ``num_partitions`` is None."""
    return df.repartition(num_partitions, *PERSON_DAY) if num_partitions else df


def collapse_person_day(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per person and day, taking the maximum of every other column."""
    aggregates = [
        F.max(quoted(name)).alias(name)
        for name in facts.columns
        if name not in PERSON_DAY
    ]
    return (
        facts.groupBy(*PERSON_DAY).agg(*aggregates) if aggregates else facts.distinct()
    )


def _pack_facts(day_tables: Iterable[DataFrame]) -> tuple[list[DataFrame], FactColumns]:
    """Pack each table's facts into a struct, and build expressions to unpack them after merging.

    Shuffles, sorts, joins and windows then copy one value per table instead of one per column, and
    rows do not carry a null slot for every column of the other tables.
    """
    tables = list(day_tables)
    dtypes = {
        field.name: field.dataType
        for field in union_by_name(tables).drop(*PERSON_DAY).schema
    }
    packed = []
    sources = {name: [] for name in dtypes}
    for i, table in enumerate(tables):
        struct_name, names = f"_facts_{i}", [
            name for name in table.columns if name in dtypes
        ]
        facts = struct(
            *(col(quoted(name)).cast(dtypes[name]).alias(name) for name in names)
        )
        packed.append(
            table.select(*PERSON_DAY, facts.alias(struct_name)) if names else table
        )
        for name in names:
            sources[name].append(col(struct_name)[name])
    fact_cols = {
        name: greatest(*cols) if cols[1:] else cols[0] for name, cols in sources.items()
    }
    return packed, fact_cols


def _merge_packed_facts(
    packed: Iterable[DataFrame], num_partitions: int | None
) -> DataFrame:
    return collapse_person_day(
        repartition_by_key(union_by_name(packed), "person_id", num_partitions)
    )


def merge_domain_facts(
    day_tables: Iterable[DataFrame], num_partitions: int | None = None
) -> DataFrame:
    """Merge the tables into one row per person and day, taking the maximum of shared columns.

    Each table must have at most one row per person and day. The result is partitioned by person
    into ``num_partitions``, so downstream joins, windows and aggregations need no extra shuffle.
    """
    packed, facts = _pack_facts(day_tables)
    columns = (fact.alias(name) for name, fact in facts.items())
    return _merge_packed_facts(packed, num_partitions).select(*PERSON_DAY, *columns)


def get_visit_days_and_stay_starts(
    visits: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return each person's visit dates and stay start dates in a single scan.

    A stay start carries the end date of the longest stay starting that day. It only counts as a
    recorded day if there is also a visit on that date.
    """
    stay_end = when(col(STAY_START) <= col(STAY_END), col(STAY_END))
    visit_record = {
        "date": col(VISIT_DATE),
        _RECORDED: lit(True),
        _STAY_REACH: lit(None),
    }
    stay_record = {
        "date": col(STAY_START),
        _RECORDED: lit(False),
        _STAY_REACH: stay_end,
    }
    days = visits.select("person_id", explode_records([visit_record, stay_record]))
    relevant_days = days.where(col(_RECORDED) | isnotnull(_STAY_REACH))
    return collapse_person_day(repartition_by_person_day(relevant_days, num_partitions))


def merge_with_stays(
    day_tables: Iterable[DataFrame],
    visits: DataFrame,
    num_partitions: int | None = None,
) -> tuple[DataFrame, FactColumns]:
    """Merge the day tables with :func:`get_visit_days_and_stay_starts` and flag days in any stay.

    Stay starts are unioned into the timeline, and a day is in a stay if it is on or before the
    running maximum of stay end dates. This takes one pass per person, whereas a range join would
    cost O(days * stays). The same pass finds the last positive test before each day. The returned
    facts are still packed in structs.
    """
    packed, facts = _pack_facts(day_tables)
    recorded = [table.withColumn(_RECORDED, lit(True)) for table in packed]
    person_window = Window.partitionBy("person_id").orderBy("date")
    preceding_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    max_end = greatest(_STAY_REACH, F.max(_STAY_REACH).over(preceding_window))
    last_positive = F.max(when(_is_positive(facts), col("date"))).over(preceding_window)
    days = (
        _merge_packed_facts([*recorded, visits], num_partitions)
        .withColumns(
            {IN_ANY_STAY: flag(col("date") <= max_end), _LAST_POSITIVE: last_positive}
        )
        .where(_RECORDED)
        .drop(_RECORDED, _STAY_REACH)
    )
    return days, facts


def _is_positive(facts: FactColumns) -> Column:
    return facts.get(POSITIVE_TEST, lit(0)) == 1


def prefix_conflicting_episode_columns(
    episodes: DataFrame, reserved_names: Iterable[str]
) -> DataFrame:
    """Add an ``episode_`` prefix to extra episode columns that conflict with ``reserved_names``."""
    conflicts = set(reserved_names).intersection(
        get_extra_columns(episodes, "covid_episodes")
    )
    return episodes.withColumnsRenamed({name: f"episode_{name}" for name in conflicts})


def join_cohort_dates_and_episodes(
    days: DataFrame,
    members: DataFrame,
    episodes: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join cohort dates and episodes. Persons in either with no days get one null-dated row."""
    unioned = union_by_name([members.select("person_id", *COHORT_DATES), episodes])
    aggregates = (F.max(quoted(name)).alias(name) for name in unioned.columns[1:])
    per_person = (
        repartition_by_key(unioned, "person_id", num_partitions)
        .groupBy("person_id")
        .agg(*aggregates)
    )
    return per_person.join(days, "person_id", "left")


def flag_first_reinfection(
    is_positive: Column, index_col: str, wait_days: int
) -> Column:
    """Flag each person's first positive test more than ``wait_days`` after the index date."""
    after_wait, prev_after_wait = (
        datediff(day, index_col) > wait_days for day in ("date", _LAST_POSITIVE)
    )
    return flag(is_positive & after_wait & (flag(prev_after_wait) == 0))


def build_timing_flags(facts: FactColumns, config: StudyConfig) -> dict[str, Column]:
    """Build daily flags relative to the index date and the first COVID-19 stay and ED visit."""
    index_col = config.index_column
    wait_days = config.reinfection_wait_days
    offset = datediff("date", index_col)
    died_in_window = (facts[DEATH_FLAG] == 1) & in_death_window(
        offset, config.death_window_days
    )
    flags = {
        "is_first_reinfection": flag_first_reinfection(
            _is_positive(facts), index_col, wait_days
        ),
        DEATH_IN_WINDOW: flag(died_in_window),
        "pre_covid": flag(offset <= 0),
        "post_covid": flag(offset > 0),
    }
    for grade in EVIDENCE_GRADES:
        flags[grade.in_stay] = flag(in_first_stay("date", grade))
        flags[grade.in_ed] = flag(col("date") == col(grade.ed_date))
    return flags


def get_day_closest_to_index(
    days: DataFrame, index_dates: DataFrame, *columns: str
) -> DataFrame:
    """Return ``date``, ``offset_days`` and ``columns`` for each member's day closest to the index.

    Ties go to the earlier day. Members with no rows in ``days`` get nulls.
    """
    offset = datediff("date", "index_date")
    distance = 2 * F.abs(offset) + flag(offset > 0)
    return (
        index_dates.join(days, "person_id", "left")
        .withColumn("offset_days", offset)
        .groupBy("person_id", "index_date")
        .agg(
            *(
                min_by(name, distance).alias(name)
                for name in ("date", "offset_days", *columns)
            )
        )
    )


def fill_null_indicators(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in ``int`` columns. Counts, ages and lab values keep their nulls."""
    exprs = (
        (
            f"coalesce({quoted(name)}, 0) AS {quoted(name)}"
            if dtype == "int"
            else quoted(name)
        )
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*exprs)


def day_facts(
    members: DataFrame,
    episodes: DataFrame,
    visits: DataFrame,
    day_tables: Iterable[DataFrame],
    config: StudyConfig,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the cohort's daily facts with cohort dates, extra episode columns and timing flags.

    ``visits`` (from :func:`get_visit_days_and_stay_starts`) and ``day_tables`` may include persons
    outside the cohort, who are filtered out after partitioning by person. One of ``day_tables``
    must contain the deaths.
    """
    merged, facts = merge_with_stays(day_tables, visits, num_partitions)
    days = merged.join(members.select("person_id").hint("merge"), "person_id")
    timing_flags = build_timing_flags(facts, config)
    episodes = prefix_conflicting_episode_columns(
        episodes, [*days.columns, *facts, *COHORT_DATES, *timing_flags]
    )
    timeline = join_cohort_dates_and_episodes(
        days, members, episodes, num_partitions
    ).select(
        *PERSON_DAY,
        *COHORT_DATES,
        *(fact.alias(name) for name, fact in facts.items()),
        *map(quoted, get_extra_columns(episodes, "covid_episodes")),
        *(column.alias(name) for name, column in timing_flags.items()),
        IN_ANY_STAY,
    )
    return fill_null_indicators(timeline)
