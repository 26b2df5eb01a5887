"""Queries that generate, log, publish and list alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.operators import anomalies, identity, views
from tidemark.plans import alerting, loading
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.warehouse import Warehouse
from tidemark.queries import DEFAULT_REGION
from tidemark.sources.tables import read_catalog, read_table


def build_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one alert per flagged vessel, located at its latest event in or near a protected area."""
    return AnalysisPipeline.of_folder(spark, data_dir, detailed=True).alerts


def append_anomalies(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "current",
    store: str | None = None,
) -> DataFrame:
    """Append this run's alerts and return the full alert log. Idempotent for a given ``run_id`` and ``store``."""
    warehouse = Warehouse(spark, store)
    alerts = build_anomalies(spark, data_dir)
    loading.import_tables(warehouse, data_dir, ["anomaly_log"])
    alerting.append_anomalies(warehouse.anomaly_log, alerts, run_id)
    anomaly_log = anomalies.decode_reasons(warehouse.anomaly_log.read())
    return anomaly_log.withColumn("is_new", col("batch") == run_id).drop("batch")


def publish_anomalies(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish each region's ten latest alerts, skipping any already sent from ``store``, and return all messages."""
    channel = Warehouse(spark, store).messages
    alerting.publish_anomalies(read_table(spark, data_dir, "anomaly_log"), channel)
    return anomalies.decode_messages(channel.read()).select(
        "id", "channel", *anomalies.ALERT_COLUMNS, "payload"
    )


def latest_anomalies(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION, limit: int = 50
) -> DataFrame:
    """Return a region's latest alerts, used to initialize a live feed."""
    anomaly_log = read_table(spark, data_dir, "anomaly_log")
    return views.latest_anomalies(
        anomaly_log, read_catalog(spark, data_dir), region, limit
    )


def combined_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the latest alerts from all regions into one short feed, with a headline per alert."""
    return views.combined_feed(
        read_table(spark, data_dir, "anomaly_log"), read_catalog(spark, data_dir)
    )


def anomaly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff this run's alerts against the log, labeling each vessel as new, repeated or cleared."""
    return anomalies.diff_alerts(
        build_anomalies(spark, data_dir), read_table(spark, data_dir, "anomaly_log")
    )


def flagged_vessel_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the vessel's registered name and flag as of the alert time."""
    return identity.enrich_alerts_with_identity(
        build_anomalies(spark, data_dir), read_table(spark, data_dir, "vessel_registry")
    )
