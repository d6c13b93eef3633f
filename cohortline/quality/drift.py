"""Detect weekly drift caused by failures in a site's data feed or unit conversion.

A site's baseline volumes and lab levels are medians, so they are robust to anomalous weeks as long
as those are a minority. Network-wide lab levels act as a prior worth several extra weeks per site,
so a new or small site is compared with the others. Evidence is also pooled across a week's labs.

A signal is flagged only when it deviates both by many standard errors and by a large factor. This
avoids false positives from noise at small sites and from negligible shifts at large ones. Every
week is reported: the flag is null when there is no baseline, or too little data to confirm an
apparent anomaly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asin,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_add,
    date_sub,
    exp,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    ln,
    nullifzero,
    percentile,
    percentile_approx,
    sign,
    sort_array,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cohortline.functions.dates import (
    explode_date_range,
    is_before_study_period,
    week_start,
)
from cohortline.functions.values import flag, is_finite
from cohortline.operators.joins import broadcast_if_small
from cohortline.operators.measurements import HARMONIZED_VALUE, RAW_VALUE
from cohortline.operators.rows import union_by_name
from cohortline.plans.study import Source, Study
from cohortline.sources.schemas import DELIVERED_TABLES, MEASUREMENTS, EventTable
from cohortline.sources.scratch import snapshot

SITE, WEEK = "data_partner_id", "week_start"
VOLUME = "volume"
REPEATS = "repeats"
LAB_LEVEL = "lab_level"
UNCONVERTED = "unconverted"
ALL_LABS = "all"
TRIAL_RECORDS = "trial_site_records"

# Scale factors from median absolute deviation and IQR to standard deviation, assuming normality.
_DEVIATIONS_PER_MAD = 1.4826
_DEVIATIONS_PER_IQR = 0.7413
# Without a noise floor, any change in a constant-valued lab would get an infinite score.
_MIN_LAB_NOISE = 0.01
_QUARTILES = [0.25, 0.5, 0.75]


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds for flagging a week: ``score`` standard errors and a ratio of ``factor``.

    ``borrowed_weeks`` is the weight of the network-wide prior, in weeks of a site's own data.
    ``patient_score`` caps each patient's contribution, in standard errors, to limit the effect of
    severe illness or data entry errors.
    """

    score: float = 5.0
    factor: float = 1.8
    borrowed_weeks: int = 8
    patient_score: float = 4.0


def _differs_by_factor(value: Column, baseline: Column, factor: float) -> Column:
    return greatest(value, baseline) > factor * least(value, baseline)


def _classify_signal(
    df: DataFrame, signal: str, is_large: Column, limits: DriftThresholds
) -> DataFrame:
    """Flag large deviations: 1 at the score threshold, null (inconclusive) from half of it."""
    abs_score = F.abs("score")
    flagged = when(is_large & (abs_score >= limits.score), 1).when(
        ~is_large | (abs_score < limits.score / 2), 0
    )
    return df.select(
        SITE,
        WEEK,
        lit(signal).alias("signal"),
        "subject",
        col("observed").cast("double"),
        "expected",
        "score",
        when(isnotnull("score"), flagged).alias("flagged"),
    )


def compute_weekly_volumes(counts: DataFrame) -> DataFrame:
    """Aggregate the per-person ``count`` into record counts per site, ``subject`` and week.

    Missing weeks are zero-filled up to the site's ``run_date``, or its last record if that is null.
    ``clustering`` is the record-weighted mean number of records per patient in that week.
    """
    weekly_df = counts.groupBy(
        SITE, "run_date", "subject", col(WEEK).alias("week")
    ).agg(F.sum("count").alias("records"), F.sum(F.pow("count", 2)).alias("squares"))
    next_week = lead("week").over(Window.partitionBy(SITE, "subject").orderBy("week"))
    week_after_last = date_add(F.max("week").over(Window.partitionBy(SITE)), 7)
    gap_end = greatest("week", date_sub(least(next_week, "open_week"), 7))
    has_records = col(WEEK) == col("week")
    return (
        weekly_df.withColumn(
            "open_week", coalesce(week_start("run_date"), week_after_last)
        )
        .withColumn("gap_end", gap_end)
        .withColumn(WEEK, explode_date_range("week", "gap_end", step_days=7))
        .select(
            SITE,
            WEEK,
            "subject",
            (col(WEEK) < col("open_week")).alias("is_over"),
            when(has_records, col("records")).otherwise(0).alias("observed"),
            when(has_records, col("squares") / col("records")).alias("clustering"),
        )
    )


def volume_scores(volumes: DataFrame, limits: DriftThresholds) -> DataFrame:
    """Score each weekly volume against the site's baseline, scaled by the network-wide trend.

    The trend (``tide``) accounts for epidemic waves, which affect all sites. Counts are square-root
    transformed to stabilize their variance, and a spike must exceed what one long hospital stay
    would cause. A week has no score if it was incomplete at extraction or is the site's only week.
    """
    site_window = Window.partitionBy(SITE, "subject")
    network_window = Window.partitionBy("subject", WEEK)
    volume = col("whole")
    residual = col("residual")
    trend = col("tide")

    # Use a weighted median for the trend so a failure at one large site does not affect the others.
    mean_volume = when(volume.isNotNull(), avg(volume).over(site_window))
    weight = ceil(sqrt(zeroifnull("level")))
    volume_ratio = try_divide(nullifzero(volume), "level")
    median_ratio = percentile(volume_ratio, 0.5, weight).over(network_window)
    network_trend = when(count(volume_ratio).over(network_window) > 2, median_ratio)

    robust_stddev = _DEVIATIONS_PER_MAD * percentile(F.abs(residual), 0.5).over(
        site_window
    )
    noise = greatest(robust_stddev, when(residual > 0, sqrt("clustering")), lit(1.0))
    scored_df = (
        volumes.withColumn("whole", when(col("is_over"), col("observed")))
        .withColumn("level", mean_volume)
        .withColumn("tide", coalesce(network_trend, lit(1.0)))
        .withColumn(
            "expected", percentile(volume / trend, 0.5).over(site_window) * trend
        )
        .withColumn(
            "residual", 2 * (sqrt(volume + 3 / 8) - sqrt(col("expected") + 3 / 8))
        )
        .withColumn(
            "score", when(count(volume).over(site_window) > 1, residual / noise)
        )
    )
    return _classify_signal(
        scored_df,
        VOLUME,
        _differs_by_factor(volume, col("expected"), limits.factor),
        limits,
    )


def repeat_scores(copies: DataFrame, limits: DriftThresholds) -> DataFrame:
    """Score the weekly duplicate rate (records with ``count`` > 1) against the network median.

    This detects a file delivered twice even when the volume signal is too noisy to show it.
    """
    duplicate_rate = avg(flag(col("count") > 1)).alias("observed")
    rates_df = copies.groupBy(SITE, WEEK, "subject").agg(
        duplicate_rate, count("*").alias("records")
    )
    baseline = percentile("observed", 0.5).over(Window.partitionBy("subject"))
    return _score_error_rate(
        rates_df.withColumn("expected", baseline), REPEATS, "records", limits
    )


def _score_error_rate(
    df: DataFrame, signal: str, size: str, limits: DriftThresholds
) -> DataFrame:
    """Score an error rate; a deviation is large if the valid rate drops by the threshold factor."""
    observed = col("observed")
    expected = col("expected")
    score = 2 * sqrt(size) * (asin(sqrt(observed)) - asin(sqrt(expected)))
    is_large = 1 - expected > limits.factor * (1 - observed)
    return _classify_signal(df.withColumn("score", score), signal, is_large, limits)


def compute_patient_levels(results_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``converted`` flag and ``level`` per person, concept (``subject``) and week.

    The level is the mean log absolute value, so a wrong conversion factor shifts all non-zero
    values equally. Each patient counts once, so one long hospital stay cannot dominate a week.
    """
    value = when(is_finite(HARMONIZED_VALUE), col(HARMONIZED_VALUE))
    return (
        results_df.where(col("concept_id") != 0)
        .groupBy(
            *keys, "person_id", col("concept_id").cast("string").alias("subject"), WEEK
        )
        .agg(
            F.max(flag(value.isNotNull())).alias("converted"),
            avg(ln(F.abs(value))).alias("level"),
        )
    )


def _compute_baseline_levels(levels: DataFrame, limits: DriftThresholds) -> DataFrame:
    """Compute the baseline (``usual``), ``noise`` and conversion rate per site and concept."""
    quartiles = percentile_approx("level", _QUARTILES, 1000)
    site_week = xxhash64(SITE, WEEK)
    robust_stddev = _DEVIATIONS_PER_IQR * (quartiles[2] - quartiles[0])
    network_stats_df = levels.groupBy("subject").agg(
        when(F.min(site_week) != F.max(site_week), quartiles[1]).alias("network_level"),
        when(F.min(site_week) != F.max(site_week), avg("converted")).alias(
            "network_share"
        ),
        greatest(robust_stddev, lit(_MIN_LAB_NOISE)).alias("noise"),
    )
    site_stats_df = (
        levels.groupBy(SITE, "subject", WEEK)
        .agg(quartiles[1].alias("median"), avg("converted").alias("share"))
        .groupBy(SITE, "subject")
        .agg(
            collect_list("median").alias("medians"),
            F.sum("share").alias("shares"),
            count("*").alias("weeks"),
        )
    )
    prior_weeks = limits.borrowed_weeks
    medians = sort_array(concat("medians", array_repeat("network_level", prior_weeks)))
    smoothed_rate = (col("shares") + prior_weeks * col("network_share")) / (
        col("weeks") + prior_weeks
    )
    pooled_median = get(medians, (F.size(medians) / 2).cast("int"))
    return site_stats_df.join(network_stats_df, "subject").select(
        SITE,
        "subject",
        when(isnotnull("network_level"), pooled_median).alias("usual"),
        "noise",
        smoothed_rate.alias("usual_share"),
    )


def lab_scores(levels: DataFrame, limits: DriftThresholds) -> DataFrame:
    """Score weekly lab levels and unit conversion rates, per concept and pooled across all labs.

    ``lab_level`` is the ratio to the baseline. Sicker patients shift only some values, while a
    wrong conversion factor shifts them all, so even the quartile nearest the baseline must deviate.
    ``unconverted`` is the fraction of patients without a converted value, e.g. after a unit change.
    """
    levels = snapshot(levels, "lab-levels")
    baseline_df = broadcast_if_small(
        snapshot(_compute_baseline_levels(levels, limits), "usual-levels")
    )

    def clip_score(score: Column) -> Column:
        cap = when(F.abs(score) > limits.patient_score, limits.patient_score)
        return coalesce(sign(score) * cap, score).alias("deviation")

    shift = col("level") - col("usual")
    by_concept_df = levels.join(baseline_df, [SITE, "subject"]).select(
        "*", shift.alias("shift"), clip_score(shift / col("noise"))
    )
    pooled_df = by_concept_df.groupBy(
        SITE, WEEK, "person_id", lit(ALL_LABS).alias("subject")
    ).agg(
        *(avg(name).alias(name) for name in ("converted", "usual_share", "shift")),
        clip_score(avg("deviation") * sqrt(count("deviation"))),
    )
    patient_scores_df = union_by_name([pooled_df, by_concept_df])
    weekly_df = patient_scores_df.groupBy(SITE, WEEK, "subject").agg(
        count("*").alias("patients"),
        *(avg(name).alias(name) for name in ("converted", "usual_share")),
        percentile_approx("shift", _QUARTILES, 1000).alias("shifts"),
        (avg("deviation") * sqrt(count("deviation"))).alias("score"),
    )
    weekly_df = snapshot(weekly_df, "weekly-labs")

    q1, median, q3 = (col("shifts")[i] for i in range(3))
    is_large_shift = greatest(q1, -q3) >= math.log(limits.factor)
    level_ratios_df = weekly_df.withColumns(
        {"observed": exp(median), "expected": lit(1.0)}
    )
    unconverted_cols = {
        "observed": 1 - col("converted"),
        "expected": 1 - col("usual_share"),
    }
    return _classify_signal(level_ratios_df, LAB_LEVEL, is_large_shift, limits).union(
        _score_error_rate(
            weekly_df.withColumns(unconverted_cols), UNCONVERTED, "patients", limits
        )
    )


def compute_weekly_verdicts(scores_df: DataFrame) -> DataFrame:
    """Aggregate signal scores into one row of verdicts per site and week.

    A feed passes only if all its volume and duplicate checks are conclusive, and a conversion only
    if its pooled lab checks are. ``findings`` lists the flagged signals.
    """
    signal = col("signal")
    flagged = col("flagged")
    is_volume = signal == VOLUME
    is_feed = signal.isin(VOLUME, REPEATS)
    is_pooled_lab = ~is_feed & (col("subject") == ALL_LABS)

    def build_verdict(can_fail: Column, must_pass: Column) -> Column:
        all_passed = bool_and(when(must_pass, flagged.eqNullSafe(0)))
        return when(bool_or(can_fail & (flagged == 1)), 1).when(all_passed, 0)

    finding = when(flagged == 1, concat_ws(":", signal, "subject"))
    return scores_df.groupBy(SITE, WEEK).agg(
        F.sum(when(is_volume, col("observed"))).cast("bigint").alias("records"),
        F.sum(when(is_volume, col("expected"))).alias("expected_records"),
        F.max(when(is_volume, F.abs("score"))).alias("volume_score"),
        F.max(when(~is_feed, F.abs("score"))).alias("lab_score"),
        build_verdict(is_feed, is_feed).alias("feed_broken"),
        build_verdict(~is_feed, is_pooled_lab).alias("conversion_broken"),
        array_join(sort_array(collect_list(finding)), ", ").alias("findings"),
    )


def site_drift_scores(
    spark: SparkSession, source: Source, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Return the observed value, expected value, score and flag per signal, site and week.

    ``subject`` is the table name for volumes, and a concept id or "all" for the two lab signals.
    Records dated before the study period or after their load date are excluded.
    """
    study = Study.of(spark, source)

    def read_with_week(table: EventTable) -> DataFrame:
        is_valid = ~is_before_study_period(table.date, study.config) & (
            col(table.date) <= col("load_date")
        )
        return (
            study.table(table.name)
            .where(is_valid)
            .withColumn(WEEK, week_start(table.date))
        )

    sites_df = study.person_sites.dropna()
    records_df = union_by_name(
        read_with_week(table).select(
            "person_id", WEEK, lit(table.name).alias("subject")
        )
        for table in DELIVERED_TABLES
    )
    counts_df = (
        records_df.groupBy(records_df.columns).count().join(sites_df, "person_id")
    )
    results_df = read_with_week(MEASUREMENTS).withColumnRenamed(
        MEASUREMENTS.concept, "concept_id"
    )
    levels_df = compute_patient_levels(
        results_df.where(is_finite(RAW_VALUE) | is_finite(HARMONIZED_VALUE))
    )
    volume_scores_df = volume_scores(
        compute_weekly_volumes(study.sites.describe(counts_df, SITE)), limits
    )
    return volume_scores_df.union(
        lab_scores(levels_df.join(sites_df, "person_id"), limits)
    )


def site_drift_detection(
    spark: SparkSession, source: Source, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Flag suspected feed and unit conversion failures, with one row per site and week.

    A verdict is null if the week is inconclusive. See :func:`site_drift_scores` for the scores.
    """
    return compute_weekly_verdicts(site_drift_scores(spark, source, limits))


def trial_site_screening(
    spark: SparkSession, source: Source, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Run drift detection on each weekly delivery from sites applying to join the study.

    Their records are read from ``trial_site_records``, and the sites are compared with each other.
    """
    records_df = Study.of(spark, source).inputs.stored(TRIAL_RECORDS)
    records_df = records_df.withColumn(WEEK, week_start("load_date"))
    source_table = col("source_table")
    counts_df = records_df.groupBy(
        SITE, "person_id", WEEK, source_table.alias("subject")
    ).count()
    volumes_df = compute_weekly_volumes(
        counts_df.withColumn("run_date", lit(None).cast("date"))
    )
    levels_df = compute_patient_levels(
        records_df.where(source_table == MEASUREMENTS.name), SITE
    )
    id_counts_df = records_df.groupBy(
        SITE, "record_id", WEEK, source_table.alias("subject")
    ).count()
    signals = (
        (volume_scores, volumes_df),
        (repeat_scores, id_counts_df),
        (lab_scores, levels_df),
    )
    return compute_weekly_verdicts(
        union_by_name(score_fn(df, limits) for score_fn, df in signals)
    )
