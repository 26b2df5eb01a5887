"""Analyst reports on vessel activity in and around protected areas, and its trends over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    trunc,
    when,
)

from tidemark.functions.text import normalize_code
from tidemark.functions.times import seconds_between
from tidemark.operators.areas import AREA_KEY, KM_PER_DEGREE, get_area_names
from tidemark.operators.features import VESSEL_KEY, VISIT_KEY
from tidemark.operators.grid import HOLDS, REACHES, PolygonGridIndex, labels_sql
from tidemark.operators.rules import RULES, Rule
from tidemark.operators.skew import JoinLookup, top_n_per_group
from tidemark.operators.zones import MercatorZoneClassifier, ZoneClassifier
from tidemark.regions import RegionCatalog
from tidemark.runtime import checkpoint_dataframe

SWEEP_WIDTHS_KM = (2, 5, 10, 20)
TOP_VISITORS = 5


def _zone_count_exprs(*zones: str) -> list[Column]:
    return [
        expr(f"count_if(proximity_zone = '{zone}') AS events_{zone}") for zone in zones
    ]


def _sum_exprs(*columns: str) -> list[Column]:
    return [expr(f"sum({column}) AS {column}") for column in columns]


def _count_vessels_inside() -> Column:
    return expr("count(vessel_id) FILTER (WHERE events_inside > 0) AS vessels_inside")


def area_activity_profile(matches: DataFrame, staged_areas: DataFrame) -> DataFrame:
    """Summarize events in and near every area, including areas with none. An event counts for each area it matches."""
    activity = matches.groupBy(*AREA_KEY).agg(
        expr("count_if(is_inside) AS inside_events"),
        expr("count_if(NOT is_inside) AS edge_events"),
        expr("count_if(is_inside AND event_type = 'fishing') AS fishing_inside"),
        expr("count_if(event_type = 'gap') AS gap_events"),
        expr("count_if(match_count > 1) AS shared_events"),
        expr("count(DISTINCT vessel_id) AS vessels"),
        expr("min(start_ts) AS first_ts"),
        expr("max(start_ts) AS last_ts"),
    )
    areas_with_geom = staged_areas.filter("size(geom) > 0").select(*AREA_KEY).distinct()
    return (
        areas_with_geom.join(get_area_names(staged_areas), AREA_KEY)
        .join(activity, AREA_KEY, "left")
        .fillna(0)
    )


def area_top_visitors(classified: DataFrame, top_n: int = TOP_VISITORS) -> DataFrame:
    """Return the ``top_n`` vessels per area by event count. These carry the most weight in the area's score."""
    visits = checkpoint_dataframe(
        classified.filter("mpa_id IS NOT NULL AND vessel_id IS NOT NULL")
        .groupBy(*VISIT_KEY)
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(proximity_zone = 'inside') AS inside_events"),
        )
    )
    order = [desc("event_count"), desc("inside_events"), "vessel_id"]
    return (
        top_n_per_group(visits, AREA_KEY, order, top_n)
        .join(
            visits.groupBy(*AREA_KEY).agg(expr("sum(event_count) AS area_events")),
            AREA_KEY,
        )
        .selectExpr(
            *AREA_KEY,
            "vessel_id",
            "place",
            "event_count",
            "inside_events",
            "event_count / area_events AS event_share",
        )
    )


def effort_near_areas(raw_effort: DataFrame, zones: ZoneClassifier) -> DataFrame:
    """Sum reported fishing hours inside each area and in its edge zone. Hours are attributed to at most one area."""
    return (
        zones.classify(raw_effort.filter("vessel_id IS NOT NULL"))
        .filter("mpa_id IS NOT NULL")
        .groupBy(*AREA_KEY)
        .agg(
            expr(
                "sum(if(proximity_zone = 'inside', coalesce(hours, 0), 0)) AS hours_inside"
            ),
            expr(
                "sum(if(proximity_zone = 'edge', coalesce(hours, 0), 0)) AS hours_edge"
            ),
            expr("count(*) AS reports"),
            expr("count(DISTINCT vessel_id) AS vessels"),
        )
    )


def fishing_inside(events: DataFrame, zones: ZoneClassifier) -> DataFrame:
    """Count each vessel's fishing events inside any area of ``zones``, with their total hours and area ids."""
    fishing_events = events.filter("event_type = 'fishing' AND vessel_id IS NOT NULL")
    duration_seconds = greatest(seconds_between("start_ts", "end_ts"), lit(0))
    return (
        zones.holders(fishing_events)
        .selectExpr("*", "posexplode(holders) AS (nth_area, mpa_id)")
        .withColumn("seconds", duration_seconds)
        .groupBy(*VESSEL_KEY)
        .agg(
            expr("count_if(nth_area = 0) AS event_count"),
            expr(
                "double(sum(seconds) FILTER (WHERE nth_area = 0)) / 3600 AS fishing_hours"
            ),
            expr("sort_array(collect_set(mpa_id)) AS mpa_ids"),
        )
    )


def zone_method_comparison(
    events: DataFrame, zones: ZoneClassifier, mercator_zones: MercatorZoneClassifier
) -> DataFrame:
    """Cross-tabulate each region's events by their degree-based and their Mercator-based zone."""
    with_degree_zone = zones.classify(events).withColumnRenamed(
        "proximity_zone", "degree_zone"
    )
    return (
        mercator_zones.classify(with_degree_zone, "mercator_zone")
        .groupBy("region", "degree_zone", "mercator_zone")
        .agg(
            expr("count(*) AS event_count"),
            expr("count(DISTINCT vessel_id) AS vessels"),
        )
        .withColumn(
            "event_share",
            expr("event_count / sum(event_count) OVER (PARTITION BY region)"),
        )
    )


def buffer_width_sweep(
    events: DataFrame, polygons: DataFrame, widths_km: Sequence[int] = SWEEP_WIDTHS_KM
) -> DataFrame:
    """Count each region's events per zone for several widths of the edge zone, in one pass over the events."""
    exploded_widths = explode(lit(list(widths_km)))
    buffered = polygons.withColumn("buffer_km", exploded_widths).withColumn(
        "radius", col("buffer_km") / KM_PER_DEGREE
    )
    return (
        PolygonGridIndex(buffered, "buffer_km")
        .relate(events, "around")
        .selectExpr(
            *VESSEL_KEY,
            f"array_contains(around.relation, {HOLDS}) IS TRUE AS inside",
            f"array_min({labels_sql('around', REACHES)}) AS narrowest",
        )
        .groupBy(*VESSEL_KEY, "inside", "narrowest")
        .agg(expr("count(*) AS events"))
        .withColumn("buffer_km", exploded_widths)
        .withColumn("near", expr("inside OR coalesce(narrowest <= buffer_km, false)"))
        .groupBy("region", "buffer_km")
        .agg(
            expr("sum(if(inside, events, 0)) AS events_inside"),
            expr("sum(if(near AND NOT inside, events, 0)) AS events_edge"),
            expr("sum(if(near, 0, events)) AS events_outside"),
            expr("count(DISTINCT if(near, vessel_id, NULL)) AS vessels_near"),
        )
    )


def flag_state_summary(classified: DataFrame) -> DataFrame:
    """Compare flag states by how much of their fleets' activity is in or near protected areas."""
    return (
        classified.groupBy(
            *VESSEL_KEY,
            coalesce(normalize_code("vessel_flag"), lit("UNKNOWN")).alias("flag_state"),
        )
        .agg(expr("count(*) AS event_count"), *_zone_count_exprs("inside", "edge"))
        .groupBy("region", "flag_state")
        .agg(
            *_sum_exprs("event_count", "events_inside", "events_edge"),
            expr("count(vessel_id) AS vessels"),
            _count_vessels_inside(),
        )
        .withColumn("near_share", expr("(events_inside + events_edge) / event_count"))
    )


def cross_region_vessels(
    vessels: DataFrame, classified: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return vessels flagged in two or more regions. An event loaded for several regions is counted once."""
    raised_flags = array(
        *(
            when(bool_or(array_contains("flags", rule.flag)), rule.flag)
            for rule in rules
        )
    )
    inside_counts = (
        classified.filter("proximity_zone = 'inside' AND vessel_id IS NOT NULL")
        .groupBy("vessel_id")
        .agg(expr("count(DISTINCT event_id) AS inside_events"))
    )
    return (
        vessels.groupBy("vessel_id")
        .agg(
            expr(
                "sort_array(collect_list(region) FILTER (WHERE size(flags) > 0)) AS flagged_regions"
            ),
            expr("int(count(*)) AS active_regions"),
            array_compact(raised_flags).alias("flags"),
        )
        .filter("size(flagged_regions) >= 2")
        .join(inside_counts, "vessel_id", "left")
        .fillna({"inside_events": 0})
    )


def monthly_zone_trend(classified: DataFrame, catalog: RegionCatalog) -> DataFrame:
    """Count events per zone and month in each region's date range, with the month-over-month change in inside events."""
    month_key = ["region", "month"]
    windows = JoinLookup(
        catalog.month_windows().withColumn("month", trunc("window_start", "month")),
        month_key,
    )
    with_month = classified.withColumn("day", expr("date(start_ts)")).withColumn(
        "month", trunc("day", "month")
    )
    counts = (
        windows.join(with_month)
        .filter("day BETWEEN window_start AND window_end")
        .groupBy(*month_key, "vessel_id")
        .agg(*_zone_count_exprs("inside", "edge", "outside"))
        .groupBy(*month_key)
        .agg(
            *_sum_exprs("events_inside", "events_edge", "events_outside"),
            _count_vessels_inside(),
        )
    )
    prev_month_inside = lag("events_inside").over(
        Window.partitionBy("region").orderBy("month")
    )
    return (
        windows.table.join(counts, month_key, "left")
        .fillna(0)
        .withColumn("inside_change", col("events_inside") - prev_month_inside)
        .drop("month")
    )
