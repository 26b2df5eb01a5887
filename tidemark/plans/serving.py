"""Serving layer that exposes a warehouse's stored results to maps, APIs and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tidemark.operators import monitoring, views
from tidemark.plans.warehouse import Warehouse
from tidemark.regions import RegionCatalog


class ResultViews:
    """Read-only views of the latest stored results. Out-of-range arguments raise ``ValueError``."""

    def __init__(self, warehouse: Warehouse, catalog: RegionCatalog):
        self._store, self._catalog = warehouse, catalog

    def regions(self) -> DataFrame:
        """Return the configured regions."""
        return self._catalog.frame.orderBy("region")

    def vessels(
        self,
        region: str,
        min_score: float = 0.0,
        limit: int = views.DEFAULT_LIMIT,
        offset: int = 0,
    ) -> DataFrame:
        """Return one page of a region's vessels, ordered by descending risk score."""
        vessel_results = self._store.vessel_results.read([region])
        return views.list_vessels(
            vessel_results, self._catalog, region, min_score, limit, offset
        )

    def vessel(self, vessel_id: str, region: str | None = None) -> DataFrame:
        """Return a vessel's result in ``region`` (default: the first region that scored it). Empty if not found."""
        vessel_df = self._store.vessel_results.read(self._scope(region)).filter(
            col("vessel_id") == vessel_id
        )
        return views.vessel_detail(vessel_df)

    def areas(self, region: str | None = None) -> DataFrame:
        """Return the areas ranked within ``region``, or across all regions if it is omitted."""
        scores = self._store.area_scores.read(self._scope(region))
        return (
            views.area_leaderboard(scores)
            if region is None
            else views.list_areas(scores, self._catalog, region)
        )

    def area(self, mpa_id: str, region: str | None = None) -> DataFrame:
        """Return an area's score with its region's highest-risk vessels. Empty if the area has no score."""
        regions = self._scope(region)
        area_df = self._store.area_scores.read(regions).filter(col("mpa_id") == mpa_id)
        return views.area_detail(area_df, self._store.vessel_results.read(regions))

    def hotspots(self, region: str, box: Sequence[float] | None = None) -> DataFrame:
        """Return a region's hotspot cells by descending intensity, optionally filtered to a bounding box."""
        hotspots_df = self._store.hotspots.read(
            [region], more_columns="curve_place bigint"
        )
        cells = views.hotspots_in_view(hotspots_df, self._catalog, region, box).drop(
            "curve_place"
        )
        return cells.orderBy(desc("intensity"), "cell_id")

    def alerts(self, region: str, limit: int = views.DEFAULT_LIMIT) -> DataFrame:
        """Return a region's latest alerts."""
        views.validate_limit(limit)
        latest_alerts = self._store.anomaly_log.newest([region], limit)
        return views.latest_anomalies(
            latest_alerts, self._catalog, region, limit
        ).orderBy("place")

    def feed(self) -> DataFrame:
        """Return the latest alerts across all regions, each with a headline."""
        latest_alerts = self._store.anomaly_log.newest(
            self._catalog.names, views.FEED_PER_REGION, views.FEED_LENGTH
        )
        return views.combined_feed(latest_alerts, self._catalog)

    def gauges(self) -> DataFrame:
        """Return the metrics of each region's latest run."""
        return monitoring.latest_run_gauges(self._store.run_history.read()).orderBy(
            "region"
        )

    def trends(self) -> DataFrame:
        """Return the runs from the last seven days, newest first."""
        return monitoring.run_trends(self._store.run_history.read()).orderBy(
            desc("ts"), "region"
        )

    def _scope(self, region: str | None) -> list[str] | None:
        return None if region is None else self._catalog.only([region]).names
