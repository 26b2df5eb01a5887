"""Versioned tables that are overwritten per region."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tidemark.operators.skew import repartition_by_keys
from tidemark.own_files import VacuumSnapshot, register_read, writing_below
from tidemark.paths import SharedPath
from tidemark.sinks.frames import conform_to_schema, create_empty_df

# Compaction merges a region's rows from this many tasks into one file, so a skewed region still spans several files.
TASKS_PER_FILE = 8

# The partition folder value that Spark writes for an empty string.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Rows per Parquet page in a sorted table. A page is the smallest unit that predicate pushdown can skip.
PAGE_ROWS = 1000


@dataclass(frozen=True)
class SortSpec:
    """Sort order of a table's files, which lets filters on ``column`` skip most row groups and pages.

    If ``computed`` is set, the column is derived from that SQL expression and stored with the others. Sorting
    ``across_files`` requires a shuffle and suits range filters. Otherwise each file is sorted independently and has
    Bloom filters for point lookups.
    """

    column: str
    computed: str | None = None
    across_files: bool = False

    def arranged(self, df: DataFrame) -> DataFrame:
        """Sort the rows for writing, deriving the sort column if needed."""
        df = df.withColumn(self.column, expr(self.computed or self.column))
        df = df.repartitionByRange("region", self.column) if self.across_files else df
        return df.sortWithinPartitions("region", self.column)

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options."""
        return {
            "parquet.page.row.count.limit": PAGE_ROWS,
            f"parquet.bloom.filter.enabled#{self.column}": not self.across_files,
            "parquet.bloom.filter.adaptive.enabled": True,
        }


class RegionTable:
    """A table stored under ``version=.../region=...``, with a pointer file mapping each region to its current folder.

    Overwriting partitions in place deletes old files before the new ones exist, cannot clear a region
    whose output is empty, and breaks concurrent readers. Instead, every write goes to a new version
    folder and is committed by the next pointer file. An interrupted write has no effect, and a DataFrame
    stays pinned to the snapshot it was read from. Writes never delete files; see :meth:`clean`.

    ``compact`` adds a shuffle to reduce the file count, for tables where each task would write many small files.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        compact: bool = False,
        sorting: SortSpec | None = None,
    ):
        self.folder = folder
        self._ddl = schema
        self._format = file_format
        self._options = dict(options or {})
        self._partitions = ["region", *partition_by]
        self._compact = compact
        self._sorting = sorting

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, which does not depend on the data written."""
        return StructType.fromDDL(self._ddl)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool((self.folder / "_current").names())

    def regions(self) -> list[str]:
        """Return the regions that have been written, including empty ones."""
        return sorted(self._pointers())

    def versions(self) -> dict[str, str | None]:
        """Return a unique identifier for each written region's current version, or None for an empty region."""
        return {
            region: pointer["folder"] for region, pointer in self._pointers().items()
        }

    def read(
        self, regions: Collection[str] | None = None, more_columns: str = ""
    ) -> DataFrame:
        """Read the current rows of the given regions (all by default). A table that was never written is empty.

        ``more_columns`` declares columns present in only some files, such as those written by :meth:`sift`.
        """
        schema = (
            StructType.fromDDL(f"{self._ddl}, {more_columns}")
            if more_columns
            else self.schema
        )
        folders = self._folders_to_read(regions)
        if not folders:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).options(
            basePath=str(self.folder), **self._options
        )
        return (
            reader.load(folders, self._format)
            .fillna("", self._partitions)
            .select(*schema.names)
        )

    def replace(
        self,
        df: DataFrame,
        regions: Collection[str] | None = None,
        fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the given regions (the whole table by default) with their rows in ``df``, which may be empty.

        ``fingerprints`` identifies the inputs each region was built from, for use by :meth:`outdated`.
        """
        with self._new_version() as version_dir:
            if regions is None:
                new_folders = self._write(df, version_dir)
                self._point_to(
                    {
                        **dict.fromkeys([*self._pointers(), *(fingerprints or ())]),
                        **new_folders,
                    },
                    fingerprints,
                )
            elif regions:
                new_folders = self._write(
                    df.filter(col("region").isin(list(regions))), version_dir
                )
                self._point_to({**dict.fromkeys(regions), **new_folders}, fingerprints)

    def rebuild(
        self,
        df: DataFrame,
        input_dfs: Sequence[DataFrame],
        regions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given regions, or by default those in the ``input_dfs`` that ``df`` was derived from.

        Any of these regions with no output rows is cleared. All other regions are left unchanged.
        """
        if regions is not None:
            return self.replace(df, regions)
        with self._new_version() as version_dir:
            new_folders = self._write(df, version_dir)
            other_regions = [
                region for region in self.regions() if region not in new_folders
            ]
            regions_df = reduce(
                DataFrame.union, (input_df.select("region") for input_df in input_dfs)
            )
            to_clear = (
                regions_df.filter(col("region").isin(other_regions))
                .distinct()
                .collect()
                if other_regions
                else []
            )
            self._point_to({**{row.region: None for row in to_clear}, **new_folders})

    def sift(self, df: DataFrame, flag_column: str) -> tuple[list[str], DataFrame]:
        """Split ``df`` on ``flag_column`` in a single write, and overwrite regions with the rows where it is true.

        Returns the overwritten regions and the remaining rows. Regions without flagged rows are left unchanged.
        The table's columns must already have their declared types.
        """
        with self._new_version() as version_dir, self._new_version() as staging_dir:
            df.write.parquet(str(staging_dir), partitionBy=[flag_column, "region"])
            if (staging_dir / f"{flag_column}=true").exists():
                (staging_dir / f"{flag_column}=true").publish_as(version_dir)
            new_folders = self._folders_in(version_dir)
            self._point_to(new_folders)
            register_read([str(staging_dir)])
        return list(new_folders), df.sparkSession.read.schema(df.schema).parquet(
            str(staging_dir)
        ).drop(flag_column)

    def clear(self, regions: Collection[str]) -> None:
        """Mark the given regions as empty."""
        if regions:
            self._point_to(dict.fromkeys(regions))

    def outdated(self, fingerprints: Mapping[str, str]) -> list[str]:
        """Return the regions whose committed fingerprint is missing or differs from the given one."""
        pointers = self._pointers()
        return [
            region
            for region, expected in fingerprints.items()
            if pointers.get(region, {}).get("stamp") != expected
        ]

    def current_folders(self, regions: Collection[str] | None = None) -> list[str]:
        """Return the current data folders of the given regions (all by default), for use by other tools."""
        return [
            str(self.folder / pointer["folder"])
            for region, pointer in self._pointers().items()
            if pointer["folder"] and (regions is None or region in regions)
        ]

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need. Retention may delete them while no job uses the table."""
        version_dirs = (self.folder / name for name in self.folder.names())
        all_folders = {
            str(version_dir / name)
            for version_dir in version_dirs
            for name in version_dir.names()
        }
        return sorted(all_folders - set(self.current_folders()))

    def clean(self) -> list[str]:
        """Vacuum the superseded and uncommitted data written by this process, and return the deleted folders.

        Folders read by an active ``JobScope`` are retained. So are folders written by other processes, which
        :meth:`superseded` still lists.
        """
        return VacuumSnapshot(self.folder).remove_all_but(self.current_folders())

    def _folders_to_read(self, regions: Collection[str] | None) -> list[str]:
        folders = self.current_folders(regions)
        register_read(folders)
        return folders

    def _write(self, df: DataFrame, version_dir: SharedPath) -> dict[str, str]:
        df = conform_to_schema(df, self.schema)
        options = self._options
        if self._compact:
            df = repartition_by_keys(
                df,
                *self._partitions,
                expr(f"spark_partition_id() DIV {TASKS_PER_FILE}"),
            )
        if self._sorting:
            df = self._sorting.arranged(df)
            options = self._sorting.options() | options
        df.write.save(
            str(version_dir), self._format, partitionBy=self._partitions, **options
        )
        return self._folders_in(version_dir)

    def _new_version(self) -> AbstractContextManager[SharedPath]:
        return writing_below(self.folder, "version=v")

    @staticmethod
    def _folders_in(version_dir: SharedPath) -> dict[str, str]:
        folders = {
            unquote(name.removeprefix("region=")): f"{version_dir.name}/{name}"
            for name in version_dir.names()
        }
        return {
            "" if region == _EMPTY_PARTITION else region: folder
            for region, folder in folders.items()
        }

    def _pointers(self) -> dict[str, dict]:
        pointer_dir = self.folder / "_current"
        file_names = pointer_dir.names()
        return (
            json.loads((pointer_dir / file_names[-1]).read_text()) if file_names else {}
        )

    def _point_to(
        self,
        folders: Mapping[str, str | None],
        fingerprints: Mapping[str, str] | None = None,
    ) -> None:
        pointer_dir = self.folder / "_current"
        commit_id = (
            max(
                (int(name.removesuffix(".json")) for name in pointer_dir.names()),
                default=0,
            )
            + 1
        )
        updates = {
            region: {"folder": folder, "stamp": (fingerprints or {}).get(region)}
            for region, folder in folders.items()
        }
        (pointer_dir / f"{commit_id:010d}.json").write_text(
            json.dumps({**self._pointers(), **updates}, indent=1)
        )
