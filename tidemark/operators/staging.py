"""Flatten and cast the raw tables, and deduplicate events to their latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, expr

from tidemark.functions.barrier import pushdown_barrier
from tidemark.functions.geometry import (
    HAS_VALID_COORDINATES,
    filter_valid_polygons,
    vertex_count,
)
from tidemark.functions.times import parse_utc_timestamp
from tidemark.operators.skew import top_n_per_group

EVENT_KEY = ["region", "event_id"]

# Duplicates with the same ``landed_at`` are ordered by these columns (ascending, nulls last) and the first is kept.
CORE_EVENT_COLUMNS = ("event_type", "start_ts", "end_ts", "lat", "lon")
TIE_BREAKERS = (*CORE_EVENT_COLUMNS, "vessel_id", "vessel_flag", "met_vessel_id")


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Flatten raw events and convert their timestamps to UTC. Only rows without an id are dropped."""
    return raw_events.filter("id IS NOT NULL").select(
        expr("id AS event_id"),
        "region",
        "event_type",
        expr("type AS source_type"),
        parse_utc_timestamp("start_time").alias("start_ts"),
        parse_utc_timestamp("end_time").alias("end_ts"),
        "position.lat",
        "position.lon",
        *(
            expr(f"vessel.{field} AS vessel_{field}")
            for field in ("id", "name", "flag", "type")
        ),
        "met_vessel_id",
        "landed_at",
    )


def stage_effort(raw_effort: DataFrame) -> DataFrame:
    """Keep the effort reports that have a vessel id."""
    return raw_effort.filter("vessel_id IS NOT NULL").selectExpr(
        "region", "vessel_id", "hours AS fishing_hours"
    )


def stage_areas(raw_areas: DataFrame) -> DataFrame:
    """Keep the area features that have an id, each with its valid polygons and a count of the dropped ones."""
    return (
        raw_areas.filter("site_id IS NOT NULL")
        .withColumn("usable", pushdown_barrier(filter_valid_polygons("geom")))
        .selectExpr(
            "region",
            "string(site_id) AS mpa_id",
            "name AS mpa_name",
            "iucn_cat AS iucn_category",
            "usable AS geom",
            "coalesce(array_size(geom), 0) - size(usable) AS dropped_polygons",
        )
        .withColumn("vertex_count", vertex_count("geom"))
    )


def version_sort_key() -> Column:
    """Return a struct of the row's values that sorts first for the row that :func:`keep_latest_version` keeps."""
    nulls_last = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in TIE_BREAKERS
    )
    return expr(
        f"struct(timestamp_ntz'1970-01-01 00:00:00' - landed_at AS age, {nulls_last}, landed_at)"
    )


def keep_latest_version(events: DataFrame) -> DataFrame:
    """Keep the row with the latest ``landed_at`` for each region and event id, with all its columns.

    Each task deduplicates its own rows before the shuffle, so a heavily duplicated event causes no skew.
    The id comes first in the key because sorts compare the first column fastest.
    """
    order = [
        desc("landed_at"),
        *(asc_nulls_last(name) for name in TIE_BREAKERS if name in events.columns),
    ]
    return top_n_per_group(events, ["event_id", "region"], order, 1).drop("place")


def current_events(staged_events: DataFrame) -> DataFrame:
    """Deduplicate staged events, keeping the latest version of each event per region."""
    return keep_latest_version(
        staged_events.select(*EVENT_KEY, *TIE_BREAKERS, "landed_at")
    )


def current_places(staged_events: DataFrame) -> DataFrame:
    """Return :func:`current_events` without the vessel columns. They break ties last, so the scan can prune them."""
    return keep_latest_version(
        staged_events.select(*EVENT_KEY, *CORE_EVENT_COLUMNS, "landed_at")
    )


def current_events_with_copies(staged_events: DataFrame) -> DataFrame:
    """Return :func:`current_events` plus ``copies`` (staged row count) and ``located`` (has valid coordinates)."""
    return (
        staged_events.groupBy("event_id", "region")
        .agg(F.min(version_sort_key()).alias("winner"), count("*").alias("copies"))
        .select(
            *EVENT_KEY,
            *(f"winner.{name}" for name in TIE_BREAKERS),
            "winner.landed_at",
            "copies",
        )
        .withColumn("located", expr(HAS_VALID_COORDINATES))
    )


def merge_events(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert current events by key: insert new rows, and update existing ones if the source's ``landed_at`` is later.

    ``outcome`` is 'inserted', 'updated' or 'kept'. Nothing is deleted.
    """
    values_sql = f"struct({', '.join(TIE_BREAKERS)}, landed_at)"
    joined = target.selectExpr(*EVENT_KEY, f"{values_sql} AS old").join(
        source.selectExpr(*EVENT_KEY, f"{values_sql} AS new"),
        ["event_id", "region"],
        "full",
    )
    outcome = "CASE WHEN old IS NULL THEN 'inserted' WHEN new.landed_at > old.landed_at THEN 'updated' ELSE 'kept' END"
    return (
        joined.withColumn("outcome", expr(outcome))
        .withColumn("winner", expr("if(outcome = 'kept', old, new)"))
        .select(*EVENT_KEY, "winner.*", "outcome")
    )
