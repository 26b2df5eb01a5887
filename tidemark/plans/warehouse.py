"""Definitions of all warehouse tables, stored under a single root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark import schemas
from tidemark.functions.hexgrid import Z_ORDER_SQL
from tidemark.operators.cells import CELL_KEY
from tidemark.operators.grid import STRIP_KEY
from tidemark.paths import SharedPath
from tidemark.runtime import new_scratch_path
from tidemark.sinks.logs import BatchLog
from tidemark.sinks.ranged_log import RangeIndexedLog
from tidemark.sinks.region_table import RegionTable, SortSpec
from tidemark.sinks.stored_lookup import StoredLookup

# Format options: JSON Lines with microsecond timestamps, and GeoJSON with one FeatureCollection per file.
JSON_LINES_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
GEOJSON_OPTIONS = {"maxRecordsPerFile": "1", "ignoreNullFields": "false"}

ZOOM_PARTITION_OPTIONS = {"partition_by": ["z"], "compact": True}
VESSEL_SORTING = SortSpec("vessel_id")
CURVE_SORTING = SortSpec("curve_place", Z_ORDER_SQL, across_files=True)

MESSAGE_REGION = "get_json_object(payload, '$.region')"

WORLD_REGION = "world"


class Warehouse:
    """Handles to the tables under ``root`` (default: a new scratch directory). Tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root = SharedPath(
            spark, root or new_scratch_path(spark, "warehouse")
        )

        self.event_extracts = RegionTable(
            root / "extracts/events",
            schemas.EVENT_EXTRACT,
            "json",
            JSON_LINES_OPTIONS,
            ["event_type"],
        )
        self.effort_extracts = RegionTable(
            root / "extracts/effort", schemas.EFFORT_EXTRACT, "json", JSON_LINES_OPTIONS
        )
        self.area_extracts = RegionTable(
            root / "extracts/areas", schemas.AREA_COLLECTIONS, "json", GEOJSON_OPTIONS
        )
        self.identity_extracts = root / "extracts/identities"

        self.raw_events = RegionTable(root / "raw/events", schemas.RAW_EVENTS)
        self.raw_effort = RegionTable(root / "raw/effort", schemas.RAW_EFFORT)
        self.raw_areas = RegionTable(root / "raw/areas", schemas.RAW_AREAS)
        self.site_layer = RegionTable(root / "raw/site_layer", schemas.SITE_LAYER)
        self.unreadable_event_files = RegionTable(
            root / "raw/unreadable_events", schemas.UNREADABLE_FILES
        )
        self.unreadable_event_lines = RegionTable(
            root / "raw/unreadable_lines", schemas.UNREADABLE_LINES
        )
        self.unreadable_effort_files = RegionTable(
            root / "raw/unreadable_effort", schemas.UNREADABLE_FILES
        )
        self.unreadable_effort_lines = RegionTable(
            root / "raw/unreadable_effort_lines", schemas.UNREADABLE_LINES
        )
        self.unsound_area_files = RegionTable(
            root / "raw/unsound_areas", schemas.INVALID_COLLECTIONS
        )
        self.misnumbered_areas = RegionTable(
            root / "raw/misnumbered_areas", schemas.AREAS_WITH_INVALID_SITE_ID
        )

        self.current_events = RegionTable(
            root / "marts/current_events", schemas.CURRENT_EVENTS
        )
        self.buffered_areas = RegionTable(
            root / "marts/buffered_areas", schemas.BUFFERED_AREAS
        )
        self.area_cells = StoredLookup(
            root / "marts/area_index/cells", schemas.AREA_CELLS, CELL_KEY
        )
        self.area_strips = StoredLookup(
            root / "marts/area_index/strips", schemas.AREA_STRIPS, STRIP_KEY
        )
        self.classified_events = RegionTable(
            root / "marts/classified_events", schemas.CLASSIFIED_EVENTS
        )
        self.vessel_mart = RegionTable(root / "marts/vessels", schemas.VESSEL_MART)
        self.vessel_features = RegionTable(
            root / "marts/vessel_features", schemas.VESSEL_FEATURES
        )

        self.vessel_flags = RegionTable(
            root / "results/vessel_flags", schemas.VESSEL_FLAGS
        )
        self.vessel_results = RegionTable(
            root / "results/vessels", schemas.VESSEL_RESULTS, sorting=VESSEL_SORTING
        )
        self.area_scores = RegionTable(root / "results/areas", schemas.AREA_SCORES)
        self.alerts = RegionTable(root / "results/alerts", schemas.ALERTS)
        self.hotspots = RegionTable(
            root / "results/hotspots", schemas.HOTSPOTS, sorting=CURVE_SORTING
        )
        self.hotspot_clusters = RegionTable(
            root / "results/hotspot_clusters", schemas.HOTSPOT_CLUSTERS
        )
        self.vessel_exports = RegionTable(
            root / "exports/vessels", schemas.VESSEL_RESULTS, "json", JSON_LINES_OPTIONS
        )

        self.forests = RegionTable(root / "models/forests", schemas.SAVED_FORESTS)
        self.fitted_vessels = RegionTable(
            root / "models/fitted_vessels", schemas.FITTED_VESSELS
        )

        self.hotspot_geojson = RegionTable(
            root / "maps/hotspot_geojson",
            schemas.HOTSPOT_COLLECTIONS,
            "json",
            GEOJSON_OPTIONS,
        )
        self.hotspot_tiles = RegionTable(
            root / "maps/hotspot_tiles", schemas.HOTSPOT_TILES, **ZOOM_PARTITION_OPTIONS
        )
        self.area_tiles = RegionTable(
            root / "maps/area_tiles", schemas.AREA_TILES, **ZOOM_PARTITION_OPTIONS
        )
        self.clipped_tiles = RegionTable(
            root / "maps/clipped_tiles", schemas.CLIPPED_TILES, **ZOOM_PARTITION_OPTIONS
        )

        self.anomaly_log = RangeIndexedLog(
            root / "logs/anomalies", schemas.ANOMALY_LOG, "id", "region", routed=True
        )
        self.messages = RangeIndexedLog(
            root / "logs/messages", schemas.MESSAGES, "seq", MESSAGE_REGION
        )
        self.run_history = BatchLog(root / "logs/run_history", schemas.RUN_HISTORY)
        self.run_progress = root / "logs/run_progress"

    def worldwide(self) -> Warehouse:
        """Return the separate warehouse that treats the whole world as the single region ``WORLD_REGION``."""
        return Warehouse(self.spark, str(self.root / "worldwide"))

    def clean(self) -> list[str]:
        """Delete the superseded data and aborted writes left by this process, and return the deleted directories.

        Subsequent reads are unaffected. Current rows, logs, in-progress writes and anything read by an active
        ``JobScope`` are retained, so cleanup is safe to interrupt and rerun at any time. DataFrames read outside a
        ``JobScope`` become invalid if their data has since been overwritten. Scratch data is deleted by its
        ``JobScope``.
        """
        tables = (
            table
            for table in vars(self).values()
            if isinstance(table, (RegionTable, BatchLog))
        )
        deleted_folders = [folder for table in tables for folder in table.clean()]
        worldwide = self.worldwide()
        return (
            deleted_folders + worldwide.clean()
            if worldwide.root.exists()
            else deleted_folders
        )

    def superseded(self) -> list[str]:
        """List the table directories that a retention job may delete while no job is using the warehouse."""
        tables = (
            table for table in vars(self).values() if isinstance(table, RegionTable)
        )
        superseded_folders = [
            folder for table in tables for folder in table.superseded()
        ]
        worldwide = self.worldwide()
        return (
            superseded_folders + worldwide.superseded()
            if worldwide.root.exists()
            else superseded_folders
        )
