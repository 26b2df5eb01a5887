"""List, pagination and lookup queries over stored results, for serving a map or an API."""

from __future__ import annotations

from collections.abc import Sequence
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, get, lit, when

from tidemark.functions.text import parse_strict_json
from tidemark.operators.anomalies import (
    ALERT_COLUMNS,
    decode_reasons,
    get_latest_alerts_per_region,
)
from tidemark.operators.hotspots import (
    compute_curve_ranges,
    build_region_grids,
    with_geometry,
)
from tidemark.operators.scoring import TOP_VESSELS, rounded_score, rank_areas
from tidemark.operators.skew import JoinLookup, with_global_row_number, top_n_per_group
from tidemark.regions import RegionCatalog

DEFAULT_LIMIT = 50
MAX_LIMIT = 200
MAX_VIEW_SQUARE_DEGREES = 400

# Up to this offset + limit, Spark applies a per-task limit before ranking. Deeper pages require a full sort.
MAX_SHALLOW_PAGE_ROWS = 1000

# Up to this many vessel ids are pushed down to the scan for data skipping. Larger sets use a semi join.
MAX_PUSHDOWN_VESSEL_IDS = 500

FEED_PER_REGION = 25
FEED_LENGTH = 60
DEFAULT_HEADLINE = "Flagged as anomalous."


def validate_limit(limit: int) -> None:
    """Raise ``ValueError`` unless ``limit`` is a valid page size."""
    if limit not in range(1, MAX_LIMIT + 1):
        raise ValueError(f"A page holds 1 to {MAX_LIMIT} rows, but limit is {limit!r}.")


def _validate_bbox(bbox: Sequence[float]) -> None:
    if len(bbox) != 4 or not all(isinstance(bound, Real) for bound in bbox):
        raise ValueError(
            f"A box is four numbers (west, south, east, north), not {bbox!r}."
        )
    west, south, east, north = bbox
    for low, high, extent in ((west, east, 180), (south, north, 90)):
        if not -extent <= low < high <= extent:
            raise ValueError(
                f"The box {bbox!r} must lie on the globe, with each minimum below its maximum."
            )
    if (east - west) * (north - south) > MAX_VIEW_SQUARE_DEGREES:
        raise ValueError(
            f"The box {bbox!r} covers more than {MAX_VIEW_SQUARE_DEGREES} square degrees."
        )


def _risk_sort_order() -> list[Column]:
    return [rounded_score().desc(), col("vessel_id")]


def _keep_first_region(df: DataFrame, key: str) -> DataFrame:
    return top_n_per_group(df, [key], ["region"], 1).drop("place")


def _filter_by_vessel_ids(vessels: DataFrame, vessel_ids_df: DataFrame) -> DataFrame:
    ids = [row.vessel_id for row in vessel_ids_df.take(MAX_PUSHDOWN_VESSEL_IDS + 1)]
    if len(ids) > MAX_PUSHDOWN_VESSEL_IDS:
        return vessels.join(vessel_ids_df, "vessel_id", "left_semi")
    return vessels.filter(col("vessel_id").isin(ids))


def list_vessels(
    vessels: DataFrame,
    catalog: RegionCatalog,
    region: str,
    min_score: float = 0.0,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a region's vessels scoring at least ``min_score``, flagged or not, highest score first."""
    validate_limit(limit)
    if offset < 0:
        raise ValueError(
            f"A page cannot start before the first row, but offset is {offset!r}."
        )
    filtered = catalog.rows_of(vessels, region).filter(rounded_score() >= min_score)
    if offset + limit <= MAX_SHALLOW_PAGE_ROWS:
        ranked = top_n_per_group(
            filtered, ["region"], _risk_sort_order(), offset + limit
        )
    else:
        ranked = with_global_row_number(filtered, _risk_sort_order(), "place")
    return (
        ranked.filter(col("place").between(offset + 1, offset + limit))
        .selectExpr(
            "region",
            "vessel_id",
            "bigint(place) AS place",
            "score",
            "flags",
            "reasons",
            "last_seen",
        )
        .orderBy("place")
        .limit(limit)
    )


def top_vessels(vessels: DataFrame, n: int = TOP_VESSELS) -> DataFrame:
    """Return the top ``n`` vessels per region by risk score."""
    ranked = top_n_per_group(vessels, ["region"], _risk_sort_order(), n)
    return ranked.select("region", "vessel_id", "place", "score", "reasons")


def vessel_detail(
    vessels: DataFrame, vessel_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return one result per vessel, from the alphabetically first region that scored it.

    If ``vessel_ids_df`` is given, only those vessels are returned.
    """
    filtered = (
        vessels
        if vessel_ids_df is None
        else _filter_by_vessel_ids(
            vessels, vessel_ids_df.select("vessel_id").dropna().distinct()
        )
    )
    return _keep_first_region(filtered, "vessel_id").select(
        "vessel_id", "region", "score", "flags", "reasons", "last_seen"
    )


def list_areas(
    area_scores: DataFrame, catalog: RegionCatalog, region: str
) -> DataFrame:
    """Return a region's scored areas with their rank, highest score first."""
    ranked = rank_areas(catalog.rows_of(area_scores, region))
    return ranked.select("region", "mpa_id", "score", "area_rank").orderBy(
        "area_rank", "mpa_id"
    )


def area_leaderboard(area_scores: DataFrame) -> DataFrame:
    """Rank areas across all regions, also keeping each area's rank within its region."""
    ranked = rank_areas(area_scores.select("region", "mpa_id", "score"))
    leaderboard = with_global_row_number(
        ranked, [rounded_score().desc(), "region", "mpa_id"], "place"
    )
    return leaderboard.withColumn("place", col("place").cast("int"))


def area_detail(area_scores: DataFrame, vessels: DataFrame) -> DataFrame:
    """Return each area's score from the alphabetically first region that has one, with that region's top vessels.

    Those vessels may never have been near the area; use ``profiles.area_top_visitors`` for the ones that were.
    """
    sorted_vessels_sql = "sort_array(collect_list(struct(place, struct(vessel_id, score, reasons) AS vessel))).vessel"
    top_by_region = (
        top_vessels(vessels)
        .groupBy("region")
        .agg(expr(f"{sorted_vessels_sql} AS top_vessels"))
    )
    areas = _keep_first_region(area_scores, "mpa_id")
    return (
        JoinLookup(top_by_region, ["region"])
        .join(areas)
        .select("mpa_id", "region", "score", "top_vessels")
    )


def hotspots_in_view(
    hotspots: DataFrame,
    catalog: RegionCatalog,
    region: str,
    bbox: Sequence[float] | None = None,
) -> DataFrame:
    """Return a region's cells whose centre lies in ``bbox`` (west, south, east, north), or all if it is ``None``.

    Stored cells have a ``curve_place`` column. For these, ``bbox`` is converted to range predicates on that column,
    which are pushed down to the scan for data skipping.
    """
    cells = catalog.rows_of(hotspots, region)
    if bbox is None:
        return cells
    _validate_bbox(bbox)
    west, south, east, north = bbox
    if "curve_place" in cells.columns:
        curve_ranges = compute_curve_ranges(
            build_region_grids(catalog.only([region])), bbox
        )
        range_predicates = (
            f"curve_place >= {first} AND curve_place <= {last}"
            for first, last in curve_ranges
        )
        cells = cells.filter(" OR ".join([*range_predicates, "curve_place IS NULL"]))
    in_bbox = col("centre_lon").between(west, east) & col("centre_lat").between(
        south, north
    )
    return (
        with_geometry(cells, build_region_grids(catalog))
        .filter(in_bbox)
        .select(*cells.columns)
    )


def latest_anomalies(
    anomaly_log: DataFrame,
    catalog: RegionCatalog,
    region: str,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a region's latest alerts, by id rather than by event time."""
    validate_limit(limit)
    return decode_reasons(
        get_latest_alerts_per_region(catalog.rows_of(anomaly_log, region), limit)
    ).select("id", "place", *ALERT_COLUMNS)


def combined_feed(
    anomaly_log: DataFrame,
    catalog: RegionCatalog,
    per_region: int = FEED_PER_REGION,
    length: int = FEED_LENGTH,
) -> DataFrame:
    """Merge the latest alerts of all configured regions into one feed, using each first reason as the headline."""
    validate_limit(per_region)
    validate_limit(length)
    candidates = get_latest_alerts_per_region(
        anomaly_log.filter(col("region").isin(catalog.names)), per_region
    )
    has_first_reason = col("reasons").rlike(r'\A\s*\[\s*"[^"]')
    first_reason = when(
        has_first_reason, get(parse_strict_json("reasons", "array<string>"), 0)
    )
    return (
        candidates.orderBy(desc("id"))
        .limit(length)
        .selectExpr(
            "sort_array(collect_list(struct(id, region, vessel_id, lon, lat, reasons)), false) AS feed"
        )
        .selectExpr("posexplode(feed) AS (nth, alert)")
        .selectExpr("alert.*", "nth + 1 AS place")
        .withColumn("headline", coalesce(first_reason, lit(DEFAULT_HEADLINE)))
        .select("id", "place", "region", "vessel_id", "lon", "lat", "headline")
    )
