"""Build alerts for flagged vessels, and serialize them to and from messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    desc,
    desc_nulls_last,
    explode,
    expr,
)

from tidemark.functions.text import parse_string_array, parse_strict_json
from tidemark.functions.times import to_utc_ntz, parse_utc_timestamp
from tidemark.operators.features import VESSEL_KEY
from tidemark.operators.rules import flagged
from tidemark.operators.skew import top_n_per_group

ALERT_COLUMNS = ["region", "vessel_id", "lon", "lat", "ts", "reasons"]

CHANNEL = "anomalies"

# In the payload, ``ts`` is a string ('None' if unknown) and ``reasons`` is a JSON-encoded array.
PAYLOAD_SCHEMA = "struct<id:string,region:string,vessel_id:string,lon:double,lat:double,ts:string,reasons:string>"


def latest_near_event(classified_df: DataFrame) -> DataFrame:
    """Return the latest event in or near an area per vessel and region, breaking ties by smallest event id."""
    near_area_df = classified_df.filter("vessel_id IS NOT NULL AND mpa_id IS NOT NULL")
    return top_n_per_group(
        near_area_df,
        ["vessel_id", "region"],
        [desc_nulls_last("start_ts"), "event_id"],
        1,
    ).drop("place")


def build_located_alerts(classified_df: DataFrame, vessels_df: DataFrame) -> DataFrame:
    """Join each flagged vessel's ``reasons`` to its :func:`latest_near_event`, renaming ``start_ts`` to ``ts``."""
    alerts_df = latest_near_event(classified_df).join(
        flagged(vessels_df).select(*VESSEL_KEY, "reasons"), VESSEL_KEY
    )
    return alerts_df.withColumnRenamed("start_ts", "ts")


def build_anomalies(classified_df: DataFrame, vessels_df: DataFrame) -> DataFrame:
    """Build one alert per flagged vessel, located at its :func:`latest_near_event`. Vessels without one are skipped."""
    return build_located_alerts(classified_df, vessels_df).select(*ALERT_COLUMNS)


def decode_reasons(log_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``reasons`` into an array. Anything other than an array of strings becomes null."""
    return log_df.withColumn("reasons", parse_string_array("reasons"))


def get_latest_alerts_per_region(log_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` alerts with the highest ids in each region, with their rank in ``place``."""
    return top_n_per_group(log_df, ["region"], [desc("id")], limit)


def diff_alerts(alerts_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compare a run's alerts with the alert log, labelling each vessel as 'new', 'repeat' or 'cleared'."""
    log_summary_df = log_df.groupBy(*VESSEL_KEY).agg(
        expr("count(*) AS logged"),
        expr("max(id) AS last_logged_id"),
        expr("max_by(ts, id) AS last_logged_ts"),
    )
    return alerts_df.join(log_summary_df, VESSEL_KEY, "full").selectExpr(
        *VESSEL_KEY,
        "CASE WHEN logged IS NULL THEN 'new' WHEN reasons IS NULL THEN 'cleared' ELSE 'repeat' END AS status",
        "coalesce(logged, 0) AS times_logged",
        "last_logged_id",
        "last_logged_ts",
        "ts AS current_ts",
        "reasons",
    )


def encode_messages(log_df: DataFrame) -> DataFrame:
    """Serialize alert log rows as messages for the shared channel, using the alert id as ``seq``."""
    payload_fields = (
        "id, region, vessel_id, lon, lat, coalesce(string(ts), 'None') AS ts, reasons"
    )
    return log_df.selectExpr(
        "id AS seq",
        f"'{CHANNEL}' AS channel",
        "'message' AS kind",
        f"to_json(struct({payload_fields}), map('ignoreNullFields', 'false')) AS payload",
    ).withColumn("received_at", to_utc_ntz(current_timestamp()))


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages on the shared channel into alert columns, dropping other traffic and malformed payloads."""
    return (
        messages_df.filter(f"channel = '{CHANNEL}' AND kind = 'message'")
        .withColumn(
            "alert",
            explode(array_compact(array(parse_strict_json("payload", PAYLOAD_SCHEMA)))),
        )
        .select(*messages_df.columns, "alert.*")
        .withColumns(
            {
                "id": col("id").try_cast("bigint"),
                "ts": parse_utc_timestamp("ts"),
                "reasons": parse_string_array("reasons"),
            }
        )
    )
