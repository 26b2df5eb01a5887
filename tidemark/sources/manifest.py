"""A manifest of the files in a landing folder, so that readers can discover new files without listing the folder."""

from __future__ import annotations

from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from tidemark import schemas
from tidemark.functions.files import relative_path
from tidemark.paths import SharedPath
from tidemark.runtime import written
from tidemark.sinks.frames import conform_to_schema, create_empty_df
from tidemark.sources import landing
from tidemark.sources.tables import STREAM_OPTIONS

ENTRY_SCHEMA = "path string, landed_at timestamp_ntz"
ENTRY_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# Spark needs the file paths on the driver to plan a scan. These two limits bound how many a micro-batch collects.
ENTRIES_PER_FILE = 20_000
BYTES_PER_BATCH = 8 * 2**20


class Manifest:
    """JSON Lines files in ``<landing folder>/_manifest``, with one ``{"path": ...}`` entry per landed file.

    Producers register files once they are fully written, either through this class or by renaming a file of at most
    ``ENTRIES_PER_FILE`` entries into that folder. An entry may set ``landed_at``, which defaults to the file's
    modification time. Registering a path more than once is safe.
    """

    def __init__(self, spark: SparkSession, landing_folder: str):
        self._root = SharedPath(spark, landing_folder)
        self._folder = self._root / "_manifest/entries"

    def add(self, files_df: DataFrame) -> None:
        """Register files by their ``path``, relative to the landing folder, and their ``landed_at``."""
        writer = (
            conform_to_schema(
                files_df, create_empty_df(files_df.sparkSession, ENTRY_SCHEMA).schema
            )
            .hint("rebalance")
            .write
        )
        writer.options(maxRecordsPerFile=ENTRIES_PER_FILE, **ENTRY_OPTIONS).json(
            str(self._folder), mode="append"
        )

    def add_downloads(self, downloads: Collection[str] | None = None) -> None:
        """Register the JSON and JSON Lines files in the given download folders, listing only those folders.

        By default the whole landing folder is listed, to backfill files that were never registered.
        """
        folders = (
            [self._root]
            if downloads is None
            else [self._root / name for name in downloads]
        )
        folders = [folder for folder in folders if folder.exists()]
        if (
            uris := folders
            and landing.json_files(folders, "*.{json,jsonl}").inputFiles()
        ):
            uris_df = self._root.spark.createDataFrame(pa.table({"uri": uris}))
            self.add(
                uris_df.select(
                    relative_path(self._root, "uri").alias("path"),
                    lit(None).alias("landed_at"),
                )
            )

    def stream(self) -> DataFrame:
        """Stream the entries. A trigger lists only the manifest files, one per registration, and no download folder."""
        reader = self._root.spark.readStream.schema(ENTRY_SCHEMA).options(
            **STREAM_OPTIONS, **ENTRY_OPTIONS
        )
        entries = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).json(
            self._folder.make_folder().literal()
        )
        return entries.filter(
            "NOT arrays_overlap(split(path, '/'), array('', '.', '..'))"
        )

    def open(self, entries: DataFrame) -> DataFrame:
        """Read only the files in a micro-batch of entries, as ``schemas.LANDED_FILES``. Paths must be distinct.

        Zero-byte and missing files get an empty body.
        """
        files_df = written(
            self._scan(
                entries,
                lambda files, root: landing.with_bodies(
                    landing.json_files(files), root
                ),
            )
        )
        return files_df.union(
            entries.join(files_df.select("path"), "path", "left_anti").withColumn(
                "body", lit("")
            )
        )

    def open_lines(self, entries: DataFrame) -> DataFrame:
        """Like :meth:`open`, but return one row per line of JSON Lines files. Large files are split across tasks."""
        return self._scan(entries, landing.lines_of)

    def _scan(
        self,
        entries: DataFrame,
        read_files: Callable[[list[SharedPath], SharedPath], DataFrame],
    ) -> DataFrame:
        """Load the entries' files with ``read_files``. Per-file existence checks run only if that fails."""

        def read_existing(files: list[SharedPath]) -> DataFrame:
            if not files:
                return create_empty_df(self._root.spark, schemas.LANDED_FILES)
            try:
                return read_files(files, self._root)
            except AnalysisException:
                existing_files = [file for file in files if file.exists()]
                if len(existing_files) == len(files):
                    raise
                return read_existing(existing_files)

        files_df = read_existing(
            [self._root / row.path for row in entries.select("path").collect()]
        )
        manifest_df = broadcast(entries.selectExpr("path", "landed_at AS announced_at"))
        return files_df.join(manifest_df, "path").selectExpr(
            "path", "nvl(announced_at, landed_at) AS landed_at", "body"
        )
