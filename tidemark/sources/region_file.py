"""Reader for the manually maintained YAML file of regions."""

from __future__ import annotations

from datetime import date

import yaml
from pyspark.sql import SparkSession

from tidemark import schemas
from tidemark.paths import SharedPath
from tidemark.regions import RegionCatalog

REQUIRED_KEYS = {"bbox", "start_date", "end_date"}
OPTIONAL_KEYS = {
    "name",
    "description",
    "site_ids",
    "event_types",
    "edge_buffer_km",
    "resolution",
}


def read_region_file(spark: SparkSession, path: str) -> RegionCatalog:
    """Load a catalog from a YAML mapping of region keys to settings, which are named as in ``schemas.REGIONS``."""
    entries = yaml.safe_load(SharedPath(spark, path).read_text()) or {}
    rows = [
        _build_region_row(str(region), settings or {})
        for region, settings in entries.items()
    ]
    return RegionCatalog(spark.createDataFrame(rows, schemas.REGIONS))


def _build_region_row(region: str, settings: dict) -> dict:
    missing = REQUIRED_KEYS - settings.keys()
    unknown = settings.keys() - REQUIRED_KEYS - OPTIONAL_KEYS
    if missing or unknown:
        raise ValueError(
            f"The region {region!r} lacks {sorted(missing)} and has unknown settings {sorted(unknown)}."
        )
    if len(settings["bbox"]) != 4:
        raise ValueError(f"The bbox of {region!r} must be west, south, east and north.")
    return {
        **settings,
        "region": region,
        "name": settings.get("name", region),
        "bbox": [float(bound) for bound in settings["bbox"]],
        "site_ids": [str(site) for site in settings.get("site_ids") or []],
        "event_types": list(settings.get("event_types", schemas.EVENT_TYPES)),
        **{
            key: date.fromisoformat(str(settings[key]))
            for key in ("start_date", "end_date")
        },
        **{
            key: float(value)
            for key, value in settings.items()
            if key == "edge_buffer_km" and value is not None
        },
    }
