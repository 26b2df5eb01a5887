"""Tables maintained incrementally from a stream of raw events, handling late and duplicate arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators import hotspots, staging
from tidemark.operators.skew import first_sightings
from tidemark.regions import RegionCatalog
from tidemark.sinks.logs import UpsertTable
from tidemark.streaming.job import StreamJob, recompute_replayed_batch


class DailyHotspots(StreamJob):
    """Counts distinct events per region, UTC day and cell. An event moved by an update counts under both keys."""

    _KEY = ("region", "event_date", "cell_id")

    def __init__(self, spark: SparkSession, folder: str, catalog: RegionCatalog):
        super().__init__(spark, folder)
        self._catalog = catalog
        schema = "region string, event_date date, cell_id string, intensity bigint"
        self.counts = UpsertTable(self.folder / "counts", schema, self._KEY)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        staged_events = staging.stage_events(source).withColumn(
            "event_date", expr("date(start_ts)")
        )
        return (
            hotspots.assign_cells(
                staged_events, hotspots.build_region_grids(self._catalog)
            )
            .filter("event_date IS NOT NULL")
            .select(*self._KEY, "event_id")
            .transform(first_sightings)
            .groupBy(*self._KEY)
            .agg(expr("count(*) AS intensity"))
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )

    def store_batch(self, changed_counts: DataFrame, batch_id: int) -> None:
        """Upsert the counts updated by a micro-batch."""
        if self.counts.changes.has(batch_id):
            recompute_replayed_batch(changed_counts)
        self.counts.upsert(changed_counts, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()
