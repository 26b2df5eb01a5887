"""Sessionisation and as-of joins over each vessel's event sequence.

A default vessel id can account for a large share of all events. To handle this skew, nothing here
requires a vessel's full history in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tidemark.functions.times import seconds_between
from tidemark.operators.features import VESSEL_KEY, VISIT_KEY
from tidemark.operators.skew import RangePartitionedWindow, with_global_row_number
from tidemark.runtime import checkpoint_dataframe


def area_visits(classified_events: DataFrame) -> DataFrame:
    """Group each vessel's consecutive events at one area into numbered visits.

    A visit ends at an event that is outside all areas or at another area. There is no inactivity timeout.
    """
    events = classified_events.filter(
        "vessel_id IS NOT NULL AND start_ts IS NOT NULL"
    ).selectExpr(
        *VISIT_KEY,
        "start_ts",
        "event_id",
        "proximity_zone = 'inside' AS inside",
        "event_type = 'gap' AS gap",
    )
    # Number all events first. Those outside areas can then be dropped, as the missing row numbers still end a visit.
    numbered = with_global_row_number(
        events, ["vessel_id", "region", "start_ts", "event_id"], "nth"
    )
    window = RangePartitionedWindow(
        numbered.filter("mpa_id IS NOT NULL").drop("event_id"),
        ["vessel_id", "region"],
        ["nth"],
    )
    window.add_running("previous", "max", "struct(nth, mpa_id)", include_own=False)
    window.add_running(
        "visit_no",
        "sum",
        "int((previous.nth = nth - 1 AND previous.mpa_id = mpa_id) IS NOT TRUE)",
    )
    return window.rows.groupBy(*VESSEL_KEY, "visit_no", "mpa_id").agg(
        expr("min(start_ts) AS first_ts"),
        expr("max(start_ts) AS last_ts"),
        expr("count(*) AS event_count"),
        expr("count_if(inside) AS inside_events"),
        expr("count_if(gap) AS gap_events"),
    )


def dark_gap_evidence(classified_events: DataFrame) -> DataFrame:
    """Match each gap at an area to the vessel's first non-gap event there at or after the end of the gap.

    This as-of join is implemented as a running minimum over events in descending time order.
    """
    timeline = (
        classified_events.filter("vessel_id IS NOT NULL AND mpa_id IS NOT NULL")
        .selectExpr(
            *VISIT_KEY,
            "event_id",
            "event_type",
            "event_type = 'gap' AS gap",
            "if(event_type = 'gap', end_ts, start_ts) AS moment",
        )
        .filter("moment IS NOT NULL")
    )
    descending_window = RangePartitionedWindow(
        checkpoint_dataframe(timeline),
        ["vessel_id", "region", "mpa_id"],
        [desc("moment"), "gap", "event_id"],
    )
    descending_window.add_running(
        "back", "min", "if(gap, NULL, struct(moment, event_id, event_type))"
    )
    return (
        descending_window.rows.filter("gap AND back IS NOT NULL")
        .selectExpr(
            "region",
            "event_id AS gap_event_id",
            "vessel_id",
            "mpa_id",
            "moment AS gap_end_ts",
            "back.event_id AS back_event_id",
            "back.event_type AS back_event_type",
            "back.moment AS back_ts",
        )
        .withColumn(
            "wait_seconds", seconds_between("gap_end_ts", "back_ts").cast("bigint")
        )
    )
