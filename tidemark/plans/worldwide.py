"""Worldwide risk scoring over feeds that are not partitioned by region.

No step partitions its work by region, so the single region value does not become a hot key. Results are written to
``warehouse.worldwide()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidemark.operators import anomalies, areas, features, scoring, staging
from tidemark.operators.zones import with_area_names
from tidemark.own_files import JobScope
from tidemark.plans.area_index import AreaIndex
from tidemark.plans.warehouse import WORLD_REGION, Warehouse
from tidemark.runtime import checkpoint_dataframe, run_concurrently


def run(
    warehouse: Warehouse,
    raw_events: DataFrame,
    daily_effort: DataFrame,
    site_layer: DataFrame,
) -> None:
    """Recompute and overwrite the worldwide areas, classified events, features, scores and alerts.

    Events are deduplicated by id across regions, and a single isolation forest scores all vessels.
    """
    input_dfs = (
        df.withColumn("region", lit(WORLD_REGION))
        for df in (raw_events, daily_effort, site_layer)
    )
    with JobScope():
        _write_all_outputs(warehouse.worldwide(), *input_dfs)


def _write_all_outputs(
    warehouse: Warehouse, events: DataFrame, effort: DataFrame, sites: DataFrame
) -> None:
    area_index = AreaIndex(warehouse)
    area_index.replace_areas(areas.buffered_areas(staging.stage_areas(sites)))
    buffered_areas = warehouse.buffered_areas.read()
    staged_events = staging.stage_events(events)
    events_with_zones = area_index.zones().classify(
        staging.current_events(staged_events), like=staged_events
    )
    warehouse.classified_events.replace(
        with_area_names(events_with_zones, buffered_areas)
    )

    classified_events = warehouse.classified_events.read()
    activity = checkpoint_dataframe(
        features.aggregate_vessel_activity(classified_events)
    )
    warehouse.vessel_features.replace(
        features.vessel_features(activity, staging.stage_effort(effort))
    )
    warehouse.vessel_results.replace(
        scoring.score_vessels(warehouse.vessel_features.read())
    )
    vessel_results = warehouse.vessel_results.read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.area_scores.replace(
            scoring.score_areas(activity, vessel_results)
        ),
        lambda: warehouse.alerts.replace(
            anomalies.build_located_alerts(classified_events, vessel_results)
        ),
    )


def build_vessel_report(warehouse: Warehouse) -> DataFrame:
    """Return each vessel from the latest run with its features, flags, scores and any alert's event and area ids."""
    world_warehouse = warehouse.worldwide()
    scores = world_warehouse.vessel_results.read().select(
        "vessel_id", "flags", "anomaly_score", "score"
    )
    alerts = world_warehouse.alerts.read().selectExpr(
        "vessel_id", "event_id AS alert_event_id", "mpa_id AS alert_mpa_id"
    )
    return (
        world_warehouse.vessel_features.read()
        .drop("region")
        .join(scores, "vessel_id")
        .join(alerts, "vessel_id", "left")
    )
