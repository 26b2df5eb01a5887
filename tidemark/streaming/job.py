"""Base classes for streaming jobs, with a per-job directory and continuous or available-now execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.operators.staging import stage_events
from tidemark.operators.zones import ZoneClassifier
from tidemark.paths import SharedPath
from tidemark.runtime import unless_set
from tidemark.sinks.frames import create_empty_df

POLL_INTERVAL = "5 seconds"


def recompute_replayed_batch(batch_df: DataFrame) -> None:
    """Write an already stored micro-batch to a no-op sink, since Spark only updates state if the batch is computed."""
    batch_df.write.format("noop").mode("append").save()


class QueryChain:
    """A chain of running queries, each feeding the next, that is awaited and stopped as a single query."""

    def __init__(self, queries: Iterable[StreamingQuery]):
        """Collect the queries as they start. If one fails to start, stop those already running."""
        self.queries: list[StreamingQuery] = []
        try:
            for query in queries:
                self.queries.append(query)
        except BaseException:
            self.stop()
            raise

    def processAllAvailable(self) -> None:
        """Block until all available data has been processed by every query in the chain."""
        for query in self.queries:
            query.processAllAvailable()
            # The first call may return after a trigger that listed its source before the new rows arrived.
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until any query terminates, stop the others, and propagate its exception if it failed."""
        try:
            next(query for query in cycle(self.queries) if query.awaitTermination(1))
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """A streaming query with its checkpoint and output under ``folder``. Reusing the folder resumes the job.

    The job's ``settings`` are defaults that apply only to config keys the session has not set.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, source: DataFrame, interval: str = POLL_INTERVAL) -> StreamingQuery:
        """Process ``source`` on a processing-time trigger until the returned query is stopped."""
        return self._start(self._writer(source).trigger(processingTime=interval))

    def catch_up(self, source: DataFrame) -> None:
        """Process all data added to ``source`` since the last checkpoint, then stop."""
        self._start(self._writer(source).trigger(availableNow=True)).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with ExitStack() as stack:
            for key, value in self.settings.items():
                stack.enter_context(unless_set(self.spark, key, value))
            return writer.option(
                "checkpointLocation", str(self.folder / "checkpoint")
            ).start()


class EventClassificationJob(StreamJob):
    """A job that classifies a stream of raw events using ``zones``.

    If there are too many areas to broadcast, locations that are skewed in ``past_events`` are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: ZoneClassifier,
        past_events: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._zones = zones
        self._like = None if past_events is None else stage_events(past_events)

    def classified(self, raw_events: DataFrame) -> DataFrame:
        """Stage the events and add their zone and area, without deduplicating."""
        return self._zones.classify(stage_events(raw_events), self._like)


class ParquetAppendJob(StreamJob):
    """A job that appends rows directly to Spark's exactly-once Parquet sink."""

    schema: str

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Return the rows to append. Call this directly to write them to a custom sink."""

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self.transform(source)
            .writeStream.format("parquet")
            .option("path", str(self.folder / "rows"))
        )

    def read(self) -> DataFrame:
        output_path = self.folder / "rows"
        if not output_path.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(str(output_path))
