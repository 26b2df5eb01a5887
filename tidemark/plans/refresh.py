"""Incremental refresh for late-arriving and updated events, rebuilding only the affected regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tidemark.operators.features import (
    VESSEL_KEY,
    aggregate_vessel_activity,
    vessel_features,
)
from tidemark.operators.rules import apply_rules
from tidemark.operators.zones import with_area_names
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.warehouse import Warehouse
from tidemark.regions import MAX_REGIONS
from tidemark.runtime import checkpoint_dataframe


def compute_arrival_fingerprints(raw_events: DataFrame) -> dict[str, str]:
    """Return a fingerprint per region that changes whenever the region receives rows, regardless of event time."""
    fingerprint = expr(
        "format_string('%d rows up to %s', count(*), string(max(landed_at)))"
    )
    fingerprints = dict(
        raw_events.groupBy("region").agg(fingerprint).take(MAX_REGIONS + 1)
    )
    if len(fingerprints) > MAX_REGIONS:
        raise ValueError(f"The events name more than {MAX_REGIONS} regions.")
    return fingerprints


def refresh_flags(warehouse: Warehouse, pipeline: AnalysisPipeline) -> DataFrame:
    """Rebuild the classified events and flags of the regions that received events since the last refresh.

    The first refresh builds all regions; later ones leave unchanged regions' files untouched. Returns the
    resulting flag changes; see :func:`diff_flags`.
    """
    fingerprints = compute_arrival_fingerprints(pipeline.raw_events)
    flags_table = warehouse.vessel_flags
    if not flags_table.exists():
        empty_flags = flags_table.read()
        _rebuild_regions(warehouse, pipeline, None, fingerprints)
        return diff_flags(empty_flags, flags_table.read())
    stale_regions = flags_table.outdated(fingerprints)
    before = flags_table.read(stale_regions)
    if stale_regions:
        _rebuild_regions(warehouse, pipeline, stale_regions, fingerprints)
    return diff_flags(before, flags_table.read(stale_regions))


def _rebuild_regions(
    warehouse: Warehouse,
    pipeline: AnalysisPipeline,
    regions: list[str] | None,
    fingerprints: dict[str, str],
) -> None:
    """Rebuild ``regions`` (all if ``None``). Fingerprints are committed last, so an interrupted refresh is redone."""
    region_filter = lit(True) if regions is None else col("region").isin(regions)
    filtered_pipeline = pipeline.with_activity(
        pipeline.raw_events.filter(region_filter),
        pipeline.raw_effort.filter(region_filter),
    )
    warehouse.classified_events.replace(
        with_area_names(filtered_pipeline.classified, pipeline.staged_areas), regions
    )
    activity = checkpoint_dataframe(
        aggregate_vessel_activity(warehouse.classified_events.read(regions))
    )
    warehouse.vessel_flags.replace(
        apply_rules(vessel_features(activity, filtered_pipeline.staged_effort)),
        regions,
        fingerprints,
    )


def diff_flags(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the vessels whose reasons differ between two snapshots. A missing side is filled with empty arrays."""
    array_exprs = [
        f"coalesce({side}.{column}, array()) AS {column}_{side}"
        for column in ("flags", "reasons")
        for side in ("before", "after")
    ]
    joined = before.alias("before").join(after.alias("after"), VESSEL_KEY, "full")
    return joined.selectExpr(*VESSEL_KEY, *array_exprs).filter(
        "reasons_before != reasons_after"
    )
