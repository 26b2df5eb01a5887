"""Streaming ingestion of landed event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tidemark import schemas
from tidemark.functions.times import parse_utc_timestamp
from tidemark.own_files import JobScope
from tidemark.regions import RegionCatalog
from tidemark.runtime import checkpoint_dataframe, written
from tidemark.sinks.logs import BatchLog
from tidemark.sources import landing
from tidemark.sources.manifest import Manifest
from tidemark.streaming.job import StreamJob


class EventIngest(StreamJob):
    """Ingests each event file listed in ``manifest.stream()`` exactly once, tagging its rows with the source ``path``.

    A batch reads only its own files and lists no others, so its cost does not grow with the landing folder. Unreadable
    files, including zero-byte and missing ones, are recorded in ``unreadable_files`` instead.
    """

    _FILE_NAME = landing.EVENT_FILE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: RegionCatalog,
        landing_folder: str,
    ):
        super().__init__(spark, folder)
        self._catalog = catalog
        self.manifest = Manifest(spark, landing_folder)
        self.events = BatchLog(
            self.folder / "events", f"{schemas.RAW_EVENTS}, path string"
        )
        self.unreadable_files = BatchLog(
            self.folder / "unreadable_files", schemas.UNREADABLE_FILES
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        event_files_df = landing.recognised(
            source_df, self._catalog, self._FILE_NAME
        ).drop("region")
        return event_files_df.dropDuplicates(["path"]).writeStream.foreachBatch(
            self.store_batch
        )

    def store_batch(self, entries_df: DataFrame, batch_id: int) -> None:
        """Ingest the files in one micro-batch of manifest entries idempotently."""
        with JobScope():
            entries_df = checkpoint_dataframe(entries_df)
            if not (self.unreadable_files.has(batch_id) or entries_df.isEmpty()):
                self.unreadable_files.append(
                    self._store_files(entries_df, batch_id), batch_id
                )

    def _store_files(self, entries_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the parsed events and return the unreadable files. Writing that list then marks the batch complete."""
        parsed_df = checkpoint_dataframe(
            landing.parse_event_files(self.manifest.open(entries_df), self._catalog)
        )
        self.events.append(landing.event_rows(parsed_df).filter("is_record"), batch_id)
        return landing.unreadable(parsed_df)

    def read(self) -> DataFrame:
        return self.events.read().drop("batch")

    def file_report(self) -> DataFrame:
        """Return record counts and the range of event start times for each ingested file."""
        return (
            self.read()
            .withColumn("start_ts", parse_utc_timestamp("start_time"))
            .groupBy("path", "region", "event_type")
            .agg(
                expr("count(*) AS records"),
                expr("count_if(id IS NULL) AS null_ids"),
                expr("count(DISTINCT id) AS distinct_events"),
                expr("min(start_ts) AS first_start"),
                expr("max(start_ts) AS last_start"),
            )
        )


class JsonLinesEventIngest(EventIngest):
    """Ingests the manifest's JSON Lines event files, which can be of any size and are read in parallel.

    Malformed lines go to ``unreadable_lines``, and the rest of the file is still ingested. ``unreadable_files`` records
    the files that produced no lines because they are missing, empty or blank.
    """

    _FILE_NAME = landing.EVENT_LINES_FILE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: RegionCatalog,
        landing_folder: str,
    ):
        super().__init__(spark, folder, catalog, landing_folder)
        self.unreadable_lines = BatchLog(
            self.folder / "unreadable_lines", schemas.UNREADABLE_LINES
        )

    def _store_files(self, entries_df: DataFrame, batch_id: int) -> DataFrame:
        parsed_df = written(
            landing.event_rows(
                landing.parse_event_lines(
                    self.manifest.open_lines(entries_df), self._catalog
                )
            )
        )
        self.events.append(parsed_df.filter("is_record"), batch_id)
        self.unreadable_lines.append(parsed_df.filter("NOT is_readable"), batch_id)
        empty_or_missing_df = entries_df.join(
            parsed_df.select("path").distinct(), "path", "left_anti"
        )
        return landing.recognised(empty_or_missing_df, self._catalog, self._FILE_NAME)
