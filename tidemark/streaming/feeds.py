"""Live alert feeds for one region, read from the alert log or the shared channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators.anomalies import ALERT_COLUMNS, decode_messages, decode_reasons
from tidemark.operators.skew import with_global_row_number
from tidemark.regions import RegionCatalog
from tidemark.sinks.logs import BatchLog, format_batch_name
from tidemark.streaming.job import ParquetAppendJob, StreamJob

_ALERT_SCHEMA = "region string, vessel_id string, lon double, lat double, ts timestamp_ntz, reasons array<string>"


class AnomalyFeed(StreamJob):
    """Delivers one region's rows from a streamed alert log in id order, starting with its full history.

    ``delivery_no`` is a sequence number that starts at 1 and continues across batches and restarts. Each batch
    saves its last number as a cursor, so the next batch does not need to read earlier deliveries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog: RegionCatalog, region: str
    ):
        super().__init__(spark, folder)
        catalog.require(region)
        self._region = region
        self.deliveries = BatchLog(
            self.folder / "deliveries",
            f"id bigint, {_ALERT_SCHEMA}, delivery_no bigint",
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.filter(col("region") == self._region).writeStream.foreachBatch(
            self.store_batch
        )

    def store_batch(self, alerts_df: DataFrame, batch_id: int) -> None:
        """Deliver one micro-batch of alert log rows idempotently."""
        cursor_dir = self.folder / "cursors"
        last_delivery_no = (
            int((cursor_dir / format_batch_name(batch_id - 1)).read_text())
            if batch_id
            else 0
        )
        self.deliveries.append(
            decode_reasons(
                with_global_row_number(
                    alerts_df, ["id"], "delivery_no", after=last_delivery_no
                )
            ),
            batch_id,
        )
        if not (cursor_dir / format_batch_name(batch_id)).exists():
            (cursor_dir / format_batch_name(batch_id)).write_text(
                str(last_delivery_no + self.deliveries.read_batches([batch_id]).count())
            )

    def read(self) -> DataFrame:
        return self.deliveries.read().drop("batch")


class RegionSubscription(ParquetAppendJob):
    """Stores one region's alerts from a stream of channel messages, skipping malformed payloads."""

    schema = f"seq bigint, {_ALERT_SCHEMA}"

    def __init__(
        self, spark: SparkSession, folder: str, catalog: RegionCatalog, region: str
    ):
        super().__init__(spark, folder)
        catalog.require(region)
        self._region = region

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            decode_messages(source_df)
            .filter(col("region") == self._region)
            .select("seq", *ALERT_COLUMNS)
        )
