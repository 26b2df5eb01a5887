"""Logs indexed by id range, so that the latest rows can be read without scanning older batches.

After each append the log writes a small index file, the *head*. For each region it records the row count and the id
range in each of the latest batches containing that region. The maximum id is therefore available without a scan, and
readers open only the batches whose ranges can contain the requested ids, regardless of the log's length.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import astuple, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidemark.paths import SharedPath
from tidemark.regions import MAX_REGIONS
from tidemark.sinks.logs import BatchLog, format_batch_name

MIN_ID = -(2**63)

# The index retains enough batches to cover at least this many of each region's latest rows.
DEPTH = 200


class IdRange(NamedTuple):
    """The inclusive id range and row count of one region in one batch."""

    low: int
    high: int
    rows: int
    batch: str


@dataclass
class RegionSummary:
    """A region's index entry: its total ``rows``, latest ``ranges`` and highest evicted id (``forgotten``)."""

    rows: int = 0
    ranges: list[IdRange] = field(default_factory=list)
    forgotten: int | None = None

    def add(self, new_range: IdRange) -> None:
        """Add a batch's id range and evict ranges that are no longer needed. Ids may arrive out of order."""
        self.rows += new_range.rows
        ranges = [*self.ranges, new_range]
        min_id = _get_id_lower_bound(ranges, DEPTH)
        self.ranges = [r for r in ranges if r.high >= min_id]
        evicted_ids = [r.high for r in ranges if r.high < min_id]
        self.forgotten = max(
            evicted_ids if self.forgotten is None else [*evicted_ids, self.forgotten],
            default=None,
        )


LogIndex = defaultdict[str | None, RegionSummary]


class RangeIndexedLog(BatchLog):
    """A batch log indexed by ``region``, a SQL expression, and ``id_column``, whose values must be unique.

    Each index file is named after the number of batches it covers. If the writer stops between committing a batch
    and writing its index, readers fall back to a full scan until the next append rebuilds the index.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        id_column: str,
        region: str,
        routed: bool = False,
    ):
        super().__init__(
            folder, schema, region if routed else None, sorted_by=id_column
        )
        self._id, self._region = id_column, region

    def append(self, rows: DataFrame, batch: int | str | None = None) -> None:
        batches = self.batches()
        index, batch = self._head(len(batches)), format_batch_name(
            len(batches) if batch is None else batch
        )
        if index is not None and batch in batches:
            return
        super().append(rows, batch)
        new_df, index = (
            (self.read(), LogIndex(RegionSummary))
            if index is None
            else (self.read_batches([batch]), index)
        )
        stats_df = new_df.groupBy(expr(self._region), "batch").agg(
            F.min(self._id), F.max(self._id), F.count("*")
        )
        for region, batch_name, *stats in stats_df.toLocalIterator():
            index[region].add(IdRange(*stats, batch_name))
            if len(index) > MAX_REGIONS:
                return
        self._head_file(len({*batches, batch})).write_text(
            json.dumps([(key, *astuple(index[key])) for key in index])
        )

    def highest_id(self) -> int | None:
        """Return the maximum id, which serves as the log's cursor, or ``None`` if the log is empty."""
        index = self._head()
        if index is None:
            return self.read().agg(F.max(self._id)).collect()[0][0]
        return max(
            (r.high for summary in index.values() for r in summary.ranges), default=None
        )

    def row_counts(self, regions: Collection[str]) -> dict[str, int]:
        """Return the total row count for each of the given regions."""
        index = self._head()
        region_col = expr(self._region)
        if index is None:
            counts_df = (
                self.read()
                .filter(region_col.isin(list(regions)))
                .groupBy(region_col)
                .count()
            )
            return dict.fromkeys(regions, 0) | dict(counts_df.collect())
        return {name: index[name].rows for name in regions}

    def newest(
        self, regions: Collection[str], n: int, total_limit: int | None = None
    ) -> DataFrame:
        """Return a superset of the top ``n`` rows by id for each of the given regions.

        If only the top ``total_limit`` of those rows are needed, regions known to have none of them are skipped.
        """
        index = self._head()
        by_region = {
            region: [] if index is None else index[region].ranges for region in regions
        }
        top_ranges = (
            r for ranges in by_region.values() for r in _get_top_ranges(ranges, n)
        )
        min_id = (
            MIN_ID
            if total_limit is None
            else _get_id_lower_bound(top_ranges, total_limit)
        )
        return self._read_from(
            index,
            {
                region: max(_get_id_lower_bound(ranges, n), min_id)
                for region, ranges in by_region.items()
            },
        )

    def read_from(self, min_ids: Mapping[str, int]) -> DataFrame:
        """Return a superset of the rows whose id is at least their region's lower bound in ``min_ids``."""
        return self._read_from(self._head(), min_ids)

    def _read_from(
        self, index: LogIndex | None, min_ids: Mapping[str, int]
    ) -> DataFrame:
        def is_covered_by_index(region: str) -> bool:
            return (
                index[region].forgotten is None
                or index[region].forgotten < min_ids[region]
            )

        if index is not None and all(map(is_covered_by_index, min_ids)):
            partitions = [
                (r.batch, name)
                for name in min_ids
                for r in index[name].ranges
                if r.high >= min_ids[name]
            ]
            df, min_ids = self.read_routes(partitions), {
                name: min_ids[name] for _, name in partitions
            }
        else:
            df = self.read()
        id_filter = col(self._id) >= min(min_ids.values(), default=MIN_ID)
        return df.filter(id_filter & expr(self._region).isin(list(min_ids)))

    def _head(self, num_batches: int | None = None) -> LogIndex | None:
        num_batches = len(self.batches()) if num_batches is None else num_batches
        index = LogIndex(RegionSummary)
        if num_batches and not self._head_file(num_batches).exists():
            return None
        for region, rows, ranges, max_evicted_id in (
            json.loads(self._head_file(num_batches).read_text()) if num_batches else ()
        ):
            index[region] = RegionSummary(
                rows, [IdRange(*r) for r in ranges], max_evicted_id
            )
        return index

    def _head_file(self, num_batches: int) -> SharedPath:
        return self.folder / f"_heads/{format_batch_name(num_batches)}.json"


def _get_top_ranges(ranges: Iterable[IdRange], count: int) -> list[IdRange]:
    """Return upper subranges, highest first, guaranteed to cover ``count`` rows in total, or all rows if fewer exist.

    Ids are unique, so raising a range's lower bound by one excludes at most one row.
    """
    top_ranges = []
    for id_range in sorted(ranges, reverse=True):
        if num_rows := min(id_range.rows, count):
            top_ranges.append(
                id_range._replace(
                    low=id_range.low + id_range.rows - num_rows, rows=num_rows
                )
            )
            count -= num_rows
    return top_ranges


def _get_id_lower_bound(ranges: Iterable[IdRange], count: int) -> int:
    """Return an inclusive lower bound for the ``count`` highest ids."""
    top_ranges = _get_top_ranges(ranges, count)
    return (
        min(r.low for r in top_ranges)
        if top_ranges and sum(r.rows for r in top_ranges) == count
        else MIN_ID
    )
