"""The manually maintained catalog of monitored regions and their job parameters."""

from __future__ import annotations

import copy
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tidemark.functions.geometry import BBOX_COLUMNS
from tidemark.functions.hexgrid import DEFAULT_RESOLUTION

DEFAULT_EDGE_BUFFER_KM = 10.0
MAX_REGIONS = 10_000


class RegionCatalog:
    """The configured regions, loaded from a table with the ``schemas.REGIONS`` schema.

    This is configuration rather than data. Its size is validated once, on construction, so operators
    can safely broadcast ``frame`` and DataFrames derived from it.
    """

    def __init__(self, regions: DataFrame):
        self.frame = regions.selectExpr(
            "region",
            "name",
            *(f"bbox[{i}] AS {name}" for i, name in enumerate(BBOX_COLUMNS)),
            "start_date",
            "end_date",
            "event_types",
            "coalesce(site_ids, array()) AS site_ids",
            f"coalesce(edge_buffer_km, {DEFAULT_EDGE_BUFFER_KM}D) AS edge_buffer_km",
            f"coalesce(resolution, {DEFAULT_RESOLUTION}) AS resolution",
        )
        rows = self.frame.take(MAX_REGIONS + 1)
        self._settings = {row.region: row.asDict() for row in rows}
        if len(rows) > MAX_REGIONS or len(self._settings) < len(rows):
            raise ValueError(
                f"A catalog lists each region once, and at most {MAX_REGIONS} of them."
            )

    @property
    def names(self) -> list[str]:
        """The sorted region keys."""
        return sorted(self._settings)

    def require(self, region: str) -> None:
        """Raise ``ValueError`` unless the region is configured."""
        if region not in self._settings:
            raise ValueError(f"The region {region!r} is not configured.")

    def only(self, regions: Iterable[str]) -> RegionCatalog:
        """Return a copy of the catalog filtered to the given regions."""
        regions = list(regions)
        for region in regions:
            self.require(region)
        catalog = copy.copy(self)
        catalog.frame = self.frame.filter(col("region").isin(regions))
        catalog._settings = {region: self._settings[region] for region in regions}
        return catalog

    def standardised(self) -> RegionCatalog:
        """Return a copy that uses the default edge buffer and resolution everywhere, so regions are comparable."""
        catalog = copy.copy(self)
        defaults = {
            "edge_buffer_km": DEFAULT_EDGE_BUFFER_KM,
            "resolution": DEFAULT_RESOLUTION,
        }
        catalog.frame = self.frame.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
        catalog._settings = {
            region: {**settings, **defaults}
            for region, settings in self._settings.items()
        }
        return catalog

    def rows_of(self, df: DataFrame, region: str) -> DataFrame:
        """Filter ``df`` to one region, which must be configured."""
        self.require(region)
        return df.filter(col("region") == region)

    def stamps(self, *settings: str) -> dict[str, str]:
        """Serialise the given settings of each region to JSON, for detecting stale output later."""
        return {
            region: json.dumps([row[name] for name in settings], default=str)
            for region, row in self._settings.items()
        }

    def month_windows(self) -> DataFrame:
        """Split each region's date range into calendar months, clipped to the range. Reversed ranges yield no rows."""
        month_offsets_sql = "sequence(0, int(months_between(trunc(end_date, 'month'), trunc(start_date, 'month'))))"
        month_start_sql = "add_months(trunc(start_date, 'month'), nth)"
        return (
            self.frame.filter("start_date <= end_date")
            .selectExpr("*", f"explode({month_offsets_sql}) AS nth")
            .selectExpr("region", *window_bounds_sql(month_start_sql))
        )


def broadcast_per_region(df: DataFrame, rows_per_region: int = 1) -> DataFrame:
    """Materialise a small per-region DataFrame and mark it for broadcast.

    Raise ``ValueError`` if it has more than ``MAX_REGIONS * rows_per_region`` rows.
    """
    max_rows = MAX_REGIONS * rows_per_region
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        raise ValueError(f"The data names more than {MAX_REGIONS} regions.")
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def window_bounds_sql(date_sql: str) -> tuple[str, str]:
    """Return SQL for ``window_start`` and ``window_end``: the month of ``date_sql``, clipped to the region's dates."""
    return (
        f"greatest(trunc({date_sql}, 'month'), start_date) AS window_start",
        f"least(last_day({date_sql}), end_date) AS window_end",
    )
