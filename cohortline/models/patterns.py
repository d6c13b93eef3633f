"""Frequent itemset mining and clustering of diagnoses before and after infection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    datediff,
    lit,
    size,
    sort_array,
    try_divide,
)

from cohortline.functions.values import flag
from cohortline.operators.concepts import SET_NAME_COLUMN, current_concepts
from cohortline.operators.events import coded_events
from cohortline.operators.joins import Lookup
from cohortline.operators.rows import create_literal_df
from cohortline.plans.study import Source, Study
from cohortline.sources.schemas import CONDITIONS
from cohortline.sources.scratch import snapshot

SYMPTOM_SETS = (
    "BrainFog",
    "ChestPain",
    "Cough",
    "Dyspnea",
    "Fatigue",
    "Headache",
    "Insomnia",
    "Palpitations",
)
SYMPTOM_DAYS = (28, 180)
MAX_SYMPTOMS = 16
_KMEANS_STARTS, _KMEANS_STEPS = 100, 100


def frequent_condition_combinations(
    spark: SparkSession,
    source: Source,
    least_support: float = 0.01,
    least_members: int = 5,
) -> DataFrame:
    """Find frequent combinations of diagnoses recorded on or before the index date.

    FP-growth avoids enumerating each patient's subsets. Infrequent concepts are filtered out
    first, so basket size is bounded by the number of frequent concepts.
    """
    study = Study.of(spark, source)
    cohort_size = study.indexed.count()
    min_count = max(
        least_members, math.ceil(Fraction(str(least_support)) * cohort_size), 1
    )
    onsets_df = (
        study.member_keys.narrow(coded_events(study.table(CONDITIONS.name), CONDITIONS))
        .groupBy("person_id", "concept_id")
        .agg(F.min("date").alias("onset"))
    )
    diagnoses_df = onsets_df.join(study.indexed, "person_id").where(
        "onset <= index_date"
    )
    diagnoses_df = snapshot(diagnoses_df.select("person_id", "concept_id"), "diagnoses")
    frequent_df = (
        diagnoses_df.groupBy("concept_id").count().where(col("count") >= min_count)
    )
    baskets_df = snapshot(
        Lookup.of(frequent_df)
        .keep(diagnoses_df, "concept_id")
        .groupBy("person_id")
        .agg(collect_list("concept_id").alias("items")),
        "baskets",
    )
    # Subtract 0.5 so that floating-point error cannot change the count threshold.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets_df.count(), min_count),
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    return fp_growth.fit(baskets_df).freqItemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("concept_ids"),
        size("items").alias("size"),
        col("freq").alias("members"),
        try_divide("freq", lit(cohort_size)).alias("support"),
    )


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return cluster labels from the best of multiple randomly initialised weighted k-means runs.

    Requires more than ``k`` distinct points.
    """
    rng = np.random.default_rng(seed)
    best_labels, best_cost = None, np.inf
    for _ in range(_KMEANS_STARTS):
        centroids = rng.choice(points, k, replace=False, p=weights / weights.sum())
        cost = np.inf
        for _ in range(_KMEANS_STEPS):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            new_labels = distances.argmin(axis=1)
            new_cost = weights @ distances.min(axis=1)
            cluster_weights = np.eye(k)[new_labels].T * weights
            if new_cost >= cost or not cluster_weights.any(axis=1).all():
                break
            labels, cost = new_labels, new_cost
            centroids = (
                cluster_weights @ points / cluster_weights.sum(axis=1, keepdims=True)
            )
        if cost < best_cost:
            best_labels, best_cost = labels, cost
    return best_labels


def post_covid_symptom_clusters(
    spark: SparkSession,
    source: Source,
    symptom_sets: Sequence[str] = SYMPTOM_SETS,
    clusters: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster symptomatic members by their symptoms one to six months after the index date.

    ``symptoms`` is a bit string with one digit per symptom set. Spark counts members per pattern
    (at most 255 patterns for eight sets), and k-means on the count-weighted patterns is equivalent
    to k-means on the individual members.
    """
    if len(symptom_sets) > MAX_SYMPTOMS:
        raise ValueError(
            f"patterns are counted for at most {MAX_SYMPTOMS} symptom sets"
        )
    study = Study.of(spark, source)
    lookup = Lookup.of(
        current_concepts(study.table("concept_set_members"), symptom_sets)
    )
    events_df = lookup.tag(
        coded_events(study.table(CONDITIONS.name), CONDITIONS), "concept_id"
    )
    flags = (
        F.max(flag(col(SET_NAME_COLUMN) == name)).cast("string")
        for name in symptom_sets
    )
    patients_df = snapshot(
        study.member_keys.narrow(events_df.drop("concept_id"))
        .distinct()
        .join(study.indexed, "person_id")
        .where(datediff("date", "index_date").between(*SYMPTOM_DAYS))
        .groupBy("person_id")
        .agg(concat(*flags).alias("symptoms")),
        "symptoms",
    )
    pattern_counts = dict(sorted(patients_df.groupBy("symptoms").count().collect()))
    labels = range(len(pattern_counts))
    if len(pattern_counts) > clusters:
        points = np.array([list(map(float, pattern)) for pattern in pattern_counts])
        labels = weighted_kmeans(
            points, np.array(list(pattern_counts.values())), clusters, seed
        )
    mapping = create_literal_df(
        spark, zip(pattern_counts, labels), "symptoms string, cluster int"
    )
    return patients_df.join(broadcast(mapping), "symptoms").select(
        "person_id", *mapping.columns
    )
