"""Pipeline stages from raw tables to map layers. Each stage can be run independently."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tidemark.operators import anomalies, features, scoring, staging, tiles
from tidemark.operators.forest import forest_scores
from tidemark.operators.zones import with_area_names
from tidemark.own_files import JobScope
from tidemark.plans import alerting, mapping
from tidemark.plans.area_index import AreaIndex
from tidemark.plans.warehouse import Warehouse
from tidemark.regions import RegionCatalog
from tidemark.runtime import checkpoint_dataframe, run_concurrently


def new_run_id() -> str:
    """Generate a unique run id that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


class PipelineStages:
    """Transform, score and export stages for the regions in ``catalog``; use ``catalog.only(...)`` to run a subset.

    Each stage reads the stored output of the upstream stage and never reruns it. It overwrites only these regions'
    rows in its own output tables, clearing a region if its result is empty.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        catalog: RegionCatalog,
        scorer: scoring.Scorer = forest_scores,
    ):
        self._store = warehouse
        self._catalog = catalog
        self._regions = catalog.names
        self._scorer = scorer

    def transform(self) -> None:
        """Build and write buffered areas, classified events and the vessel mart from the raw tables."""
        AreaIndex(self._store).follow_raw_areas(self._catalog, rebuild=True)
        with JobScope():
            self.classify_events()
        mart = features.vessel_mart(
            features.aggregate_vessel_activity(self._classified()), self._effort()
        )
        self._store.vessel_mart.replace(mart, self._regions)

    def score(self, run_id: str | None = None) -> None:
        """Write vessel scores, area scores and hotspots, then log the alerts unless already logged for ``run_id``."""
        with JobScope():
            activity = self._activity()
            mart = self._store.vessel_mart.read(self._regions)
            features_df = checkpoint_dataframe(
                features.sum_feature_contributions(
                    mart, features.dark_then_reappear(activity)
                )
            )
            run_concurrently(
                self._store.spark,
                lambda: self._store_scores(activity, features_df),
                self.count_hotspots,
            )
        self.log_alerts(run_id or new_run_id())

    def export(self) -> None:
        """Export the hotspot and area map layers."""
        with JobScope():
            run_concurrently(self._store.spark, self.map_hotspots, self.map_areas)

    def buffer_areas(self) -> None:
        """Rebuild the simplified areas, buffered by each region's edge zone, and their spatial index where stale."""
        AreaIndex(self._store).follow_raw_areas(self._catalog)

    def classify_events(self) -> None:
        """Deduplicate events, classify them by proximity zone against the buffered areas, and write the result."""
        warehouse = self._store
        regions = self._regions
        area_index = AreaIndex(self._store)
        area_index.refresh(regions)
        buffered_areas = warehouse.buffered_areas.read(regions)
        staged_events = staging.stage_events(warehouse.raw_events.read(regions))
        classified_events = area_index.zones(regions).classify(
            staging.current_events(staged_events), like=staged_events
        )
        warehouse.classified_events.replace(
            with_area_names(classified_events, buffered_areas), regions
        )

    def build_mart_and_scores(self) -> None:
        """Write the vessel mart and the vessel and area scores in a single pass over the classified events."""
        activity = self._activity()
        features_df = checkpoint_dataframe(
            features.vessel_features(activity, self._effort())
        )
        run_concurrently(
            self._store.spark,
            lambda: self._store.vessel_mart.replace(features_df, self._regions),
            lambda: self._store_scores(activity, features_df),
        )

    def vessel_features(self) -> DataFrame:
        """Compute vessel features from the classified events and the raw fishing effort."""
        return features.vessel_features(self._activity(), self._effort())

    def count_hotspots(self) -> None:
        """Count the classified events per grid cell and write the result."""
        mapping.store_hotspots(self._store, self._catalog, self._classified())

    def log_alerts(self, run_id: str) -> None:
        """Build alerts from the stored scores and append them to the log with new sequential ids."""
        alerts = anomalies.build_anomalies(
            self._classified(), self._store.vessel_results.read(self._regions)
        )
        alerting.append_anomalies(self._store.anomaly_log, alerts, run_id)

    def map_hotspots(self) -> None:
        """Export the hotspots as GeoJSON and as map tiles."""
        cells = self._store.hotspots.read(self._regions)
        mapping.export_hotspot_geojson(self._store, self._catalog, cells)
        mapping.export_hotspot_tiles(self._store, self._catalog, cells)

    def map_areas(self) -> None:
        """Export the area geometries for each zoom level."""
        mapping.export_area_tiles(
            self._store, self._catalog, tiles.area_features(self._staged_areas())
        )

    def _store_scores(self, activity: DataFrame, features_df: DataFrame) -> None:
        warehouse, regions = self._store, self._regions
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.vessel_features.replace(features_df, regions),
            lambda: warehouse.vessel_results.replace(
                scoring.score_vessels(features_df, self._scorer), regions
            ),
        )
        warehouse.area_scores.replace(
            scoring.score_areas(activity, warehouse.vessel_results.read(regions)),
            regions,
        )

    def _staged_areas(self) -> DataFrame:
        return staging.stage_areas(self._store.raw_areas.read(self._regions))

    def _effort(self) -> DataFrame:
        return staging.stage_effort(self._store.raw_effort.read(self._regions))

    def _classified(self) -> DataFrame:
        return self._store.classified_events.read(self._regions)

    def _activity(self) -> DataFrame:
        return checkpoint_dataframe(
            features.aggregate_vessel_activity(self._classified())
        )
