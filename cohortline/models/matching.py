"""One-to-one propensity score matching within a caliper."""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, max_by, min_by, struct

from cohortline.functions.draws import uniform_draw
from cohortline.models.weighting import VACCINES_AVAILABLE, with_propensity
from cohortline.operators.joins import broadcast_if_small
from cohortline.operators.ordering import add_row_numbers
from cohortline.plans.study import Source, Study

BANDS_PER_CALIPER = 20


def _plan_blocks(band_counts_df: DataFrame, stratum: str) -> DataFrame:
    """Greedily allocate match counts between treated and control score bands, nearest first.

    A block takes ``size`` patients from one band in each arm, starting at offset ``taken``. The
    input has at most two counts per stratum and band, regardless of the number of patients.
    """
    max_distance = BANDS_PER_CALIPER - 1

    # Nested so that it is pickled by value and executors do not need the package installed.
    def plan_stratum(bands_pdf: pd.DataFrame) -> pd.DataFrame:
        counts = bands_pdf.set_index(["arm", "band"])["count"].to_dict()
        unmatched, blocks = dict(counts), []
        treated_bands = sorted(band for arm, band in counts if arm == 1)
        for distance in sorted(range(-max_distance, max_distance + 1), key=abs):
            for band in treated_bands:
                keys = (1, band), (0, band + distance)
                if size := min(unmatched.get(key, 0) for key in keys):
                    block_id = len(blocks)
                    for key in keys:
                        offset = counts[key] - unmatched[key]
                        blocks.append(
                            (bands_pdf[stratum].iat[0], *key, block_id, offset, size)
                        )
                        unmatched[key] -= size
        return pd.DataFrame(
            blocks, columns=[stratum, "arm", "band", "block", "taken", "size"]
        )

    schema = (
        f"{stratum} bigint, arm int, band bigint, block int, taken bigint, size bigint"
    )
    return band_counts_df.groupBy(stratum).applyInPandas(plan_stratum, schema)


def match_within_caliper(
    candidates_df: DataFrame,
    stratum: str,
    arm: str,
    score: str,
    caliper: float,
    seed: int = 0,
) -> DataFrame:
    """Return matched ``treated`` (arm 1) and ``control`` (arm 0) pairs as structs of ID and score.

    Matched patients share a stratum and their scores differ by less than the caliper. Unmatched
    treated and control patients in a stratum differ by more than 95% of the caliper. Scores are
    binned into narrow bands, matches are planned from the band counts, and patients are assigned
    in seeded random order within each band. This avoids sending a large stratum to a single task.
    """
    band_keys = [stratum, "arm", "band"]
    banded_df = candidates_df.select(
        stratum,
        col(arm).alias("arm"),
        floor(col(score) * (BANDS_PER_CALIPER / caliper)).alias("band"),
        uniform_draw(f"matching/{seed}", "person_id").alias("lot"),
        struct("person_id", col(score).alias("score")).alias("patient"),
    )
    blocks_df = broadcast_if_small(
        _plan_blocks(banded_df.groupBy(band_keys).count(), stratum)
    )
    position_in_block = col("position") - col("taken")
    return (
        add_row_numbers(banded_df, band_keys, ["lot", "patient"])
        .join(blocks_df, band_keys)
        .where(position_in_block.between(1, col("size")))
        .groupBy(stratum, "block", position_in_block)
        .agg(
            max_by("patient", "arm").alias("treated"),
            min_by("patient", "arm").alias("control"),
        )
        .select(stratum, "treated", "control")
    )


def propensity_matched_pairs(
    spark: SparkSession,
    source: Source,
    caliper: float = 0.02,
    since: date = VACCINES_AVAILABLE,
) -> DataFrame:
    """Match vaccinated to unvaccinated members by propensity score within each site."""
    scored_df = with_propensity(Study.of(spark, source).covariates(), since)
    pairs = match_within_caliper(
        scored_df, "data_partner_id", "vaccinated", "propensity", caliper
    )
    return pairs.select(
        col("treated.person_id").alias("vaccinated_person_id"),
        col("control.person_id").alias("unvaccinated_person_id"),
        "data_partner_id",
        col("treated.score").alias("vaccinated_propensity"),
        col("control.score").alias("unvaccinated_propensity"),
    )
