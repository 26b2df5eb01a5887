"""Persisted spatial index of a warehouse's buffered areas, which jobs and streams reuse instead of rebuilding."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, to_json, xxhash64

from tidemark.operators import areas, staging
from tidemark.operators.grid import GridIndex, PolygonGridIndex
from tidemark.operators.zones import ZoneClassifier
from tidemark.own_files import JobScope
from tidemark.plans.warehouse import Warehouse
from tidemark.regions import RegionCatalog
from tidemark.runtime import run_concurrently
from tidemark.settings import CELLS_PER_DEGREE


class StaleIndexError(ValueError):
    """Raised when a region's buffered areas are newer than its index partition."""


class AreaIndex:
    """Grid index of the buffered areas, partitioned by region.

    Each partition records the version of the areas that it was built from. It is therefore detected as stale if a job
    fails between writing the areas and the index, or writes areas without updating the index.
    """

    def __init__(self, warehouse: Warehouse):
        self._store = warehouse
        self._tables = (warehouse.area_cells, warehouse.area_strips)

    def follow_raw_areas(
        self, catalog: RegionCatalog, rebuild: bool = False
    ) -> list[str]:
        """Rebuild the buffered areas and the index for regions whose raw areas or edge buffer have changed.

        Returns the reindexed regions. Other regions' files are left untouched unless ``rebuild`` is set.
        """
        warehouse = self._store
        versions = self._store.raw_areas.versions()
        fingerprints = {
            region: f"{config_fingerprint} {versions.get(region)}"
            for region, config_fingerprint in catalog.stamps("edge_buffer_km").items()
        }
        if stale_regions := (
            catalog.names
            if rebuild
            else warehouse.buffered_areas.outdated(fingerprints)
        ):
            buffered = areas.buffered_areas(
                staging.stage_areas(warehouse.raw_areas.read(stale_regions))
            )
            warehouse.buffered_areas.replace(
                areas.with_configured_radius(buffered, catalog),
                stale_regions,
                fingerprints,
            )
        return self.refresh(catalog.names)

    def follow_table(self, raw_areas: DataFrame) -> list[str]:
        """Sync the index with a complete raw areas table from any source, using the default edge buffer.

        Such a table is unversioned, so each region is fingerprinted by a checksum of its rows. A single scan detects
        modified, added and removed regions, and only those are rebuilt and returned. Rewriting or reordering the same
        rows does not count as a change.
        """
        buffered_table = self._store.buffered_areas
        fingerprints = dict.fromkeys(
            buffered_table.regions(), "no rows"
        ) | _compute_region_checksums(raw_areas)
        if stale_regions := buffered_table.outdated(fingerprints):
            changed_areas = staging.stage_areas(
                raw_areas.filter(col("region").isin(stale_regions))
            )
            buffered_table.replace(
                areas.buffered_areas(changed_areas), stale_regions, fingerprints
            )
        return self.refresh()

    def replace_areas(
        self, buffered: DataFrame, regions: Collection[str] | None = None
    ) -> None:
        """Overwrite the buffered areas and the index for ``regions`` (default: all). ``buffered`` may be empty."""
        self._store.buffered_areas.replace(buffered, regions)
        self.refresh(regions)

    def refresh(self, regions: Collection[str] | None = None) -> list[str]:
        """Rebuild the stale index partitions among ``regions`` (default: all) and return the rebuilt regions."""
        versions = self._store.buffered_areas.versions()
        stale_regions = self.stale(regions)
        if stale_regions:
            # All partitions must share one cell size, so the session setting only applies if none is retained.
            cell_size = self._cell_size(apart_from=stale_regions)
            fingerprints = {
                region: json.dumps([versions.get(region), cell_size])
                for region in stale_regions
            }
            with JobScope():
                grid, (cells_table, strips_table) = (
                    PolygonGridIndex(
                        self._store.buffered_areas.read(stale_regions), size=cell_size
                    ),
                    self._tables,
                )
                run_concurrently(
                    self._store.spark,
                    lambda: cells_table.store(grid.cells.table, fingerprints),
                    lambda: strips_table.store(grid.strips.table, fingerprints),
                )
        return stale_regions

    def stale(self, regions: Collection[str] | None = None) -> list[str]:
        """Return the ``regions`` (default: all) whose index was not built from their current areas."""
        versions = self._store.buffered_areas.versions()
        stale_regions = set()
        for table in self._tables:
            indexed_versions = {
                region: json.loads(partition.source)[0]
                for region, partition in table.parts().items()
            }
            stale_regions |= {
                region
                for region in versions | indexed_versions
                if versions.get(region) != indexed_versions.get(region)
            }
        return sorted(
            stale_regions if regions is None else stale_regions.intersection(regions)
        )

    def zones(self, regions: Collection[str] | None = None) -> ZoneClassifier:
        """Load a classifier for ``regions`` (default: all) from the stored index, without building or writing."""
        if stale_regions := self.stale(regions):
            raise StaleIndexError(
                f"The areas of {', '.join(stale_regions)} are newer than their index; refresh it first."
            )
        regions = self._store.buffered_areas.regions() if regions is None else regions
        return ZoneClassifier(
            GridIndex(
                *(table.lookup(regions) for table in self._tables), self._cell_size()
            )
        )

    def _cell_size(self, apart_from: Collection[str] = ()) -> float:
        retained_partitions = (
            partition
            for region, partition in self._store.area_cells.parts().items()
            if region not in apart_from
        )
        cell_sizes = (
            json.loads(partition.source)[1]
            for partition in retained_partitions
            if partition.size
        )
        return next(cell_sizes, 1 / CELLS_PER_DEGREE.get(self._store.spark))


def _compute_region_checksums(raw_areas: DataFrame) -> dict[str, str]:
    """Return a checksum per region: the row count and the sum of row hashes, so duplicate rows do not cancel out.

    Spark's hash ignores nulls and array boundaries, so it cannot distinguish a hole from a second polygon. Rows are
    serialized to JSON first, which preserves both.
    """
    row_hash = xxhash64(to_json(struct(*sorted(raw_areas.columns)))).cast(
        "decimal(20, 0)"
    )
    checksum = concat_ws(" rows ", count("*"), F.sum(row_hash))
    return dict(
        raw_areas.dropna(subset="region").groupBy("region").agg(checksum).collect()
    )
