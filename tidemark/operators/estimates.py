"""Approximate aggregations that use bounded memory per group, regardless of the number of vessels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from tidemark.operators.features import FEATURES

PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A HyperLogLog sketch with 2^14 registers has about 0.8% error, and small sets stay sparse and nearly
# exact. Ids are hashed first because the sketch ignores empty strings.
VESSEL_SKETCH = "hll_sketch_agg(if(vessel_id IS NULL, NULL, xxhash64(vessel_id)), 14)"


def estimate_vessels_per_cell(cell_events_df: DataFrame) -> DataFrame:
    """Compute each cell's exact event count (``intensity``) and approximate distinct vessel count."""
    return cell_events_df.groupBy("region", "cell_id").agg(
        expr("count(*) AS intensity"),
        expr(f"hll_sketch_estimate({VESSEL_SKETCH}) AS vessels_estimate"),
    )


def estimate_area_reach(classified_df: DataFrame) -> DataFrame:
    """Estimate distinct vessels near each area per month, merging sketches for subtotals labelled 'all'."""
    grouping_sets = [
        ["region", "mpa_id", "event_month"],
        ["region", "mpa_id"],
        ["region", "event_month"],
        ["region"],
    ]
    return (
        classified_df.dropna(subset=["mpa_id", "vessel_id", "start_ts"])
        .groupBy(
            "region", "mpa_id", expr("trunc(date(start_ts), 'month') AS event_month")
        )
        .agg(expr("count(*) AS events"), expr(f"{VESSEL_SKETCH} AS sketch"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr("sum(events) AS event_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS vessels_estimate"),
        )
        .withColumn("event_month", expr("left(string(event_month), 7)"))
        .fillna("all", ["mpa_id", "event_month"])
    )


def estimate_feature_quantiles(
    features_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of every feature in every region."""
    fractions = [pct / 100 for pct in percentiles]
    percentile_cols = (
        percentile_approx(expr(f"double({name})"), fractions, QUANTILE_ACCURACY).alias(
            name
        )
        for name in FEATURES
    )
    return (
        features_df.groupBy("region")
        .agg(expr("count(*) AS vessels"), *percentile_cols)
        .unpivot(["region", "vessels"], list(FEATURES), "feature", "estimate")
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr("region", "feature", "vessels", "inline(arrays_zip(pct, estimate))")
        .select("region", "feature", "pct", "vessels", "estimate")
    )
