"""Trace potential catch from protected areas, through at-sea encounters, to the ports where it may be landed."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tidemark.operators.skew import JoinLookup, RangePartitionedWindow
from tidemark.operators.staging import EVENT_KEY
from tidemark.own_files import JobScope
from tidemark.runtime import kept, new_scratch_path, delete_checkpoints, written

# A voyage is a vessel's events up to and including its next port visit. Catch stays on board until the voyage ends.
VOYAGE_KEY = ["region", "vessel_id", "voyage"]
EVENT_ORDER = ["start_ts", "event_id"]


def trace_catch_to_port(classified_df: DataFrame) -> DataFrame:
    """Return the port visits that unload catch taken inside an area, with the minimum number of ``transfers``.

    ``classified_df`` contains current events with their zone and ``met_vessel_id``. Events in a region are ordered by
    start time, then id. After an encounter both vessels carry the union of their catch, and a port visit unloads it
    all. The source is the earliest fishing event whose catch arrived with the minimum number of transfers.

    This is a time-respecting breadth-first search over transfers. Iteration ``n`` resolves every transfer whose sender
    already carries catch after ``n`` transfers, so each transfer is applied only once, regardless of chain length.
    """
    with JobScope():
        events_df = written(_assign_voyages(_build_custody_events(classified_df)))
        source = expr("struct(start_ts, event_id, vessel_id, mpa_id) AS source")
        arrivals_df = _propagate_catches(
            events_df.filter("role = 'catch'").select(
                *VOYAGE_KEY, *EVENT_ORDER, source
            ),
            _build_transfers(events_df),
        )
        shortest_paths_df = arrivals_df.groupBy(VOYAGE_KEY).agg(
            expr("min(struct(transfers, source)) AS best")
        )
        landings_df = events_df.filter("role = 'port'").join(
            shortest_paths_df, VOYAGE_KEY
        )
        source_cols = (
            f"best.source.{name} AS source_{name}" for name in ("event_id", "vessel_id")
        )
        output_cols = (
            *EVENT_KEY,
            "vessel_id",
            "start_ts",
            "lon",
            "lat",
            "best.transfers",
            *source_cols,
            "best.source.mpa_id",
        )
        return kept(written(landings_df.selectExpr(*output_cols)))


def _build_custody_events(classified_df: DataFrame) -> DataFrame:
    """Select the events that affect a vessel's catch, tagged by ``role``. Encounters produce one row per vessel."""
    role_sql = """
        CASE WHEN event_type = 'fishing' AND proximity_zone = 'inside' THEN 'catch'
             WHEN event_type = 'encounter' AND met_vessel_id != vessel_id THEN 'meeting'
             WHEN event_type = 'port_visit' THEN 'port' END"""
    vessel_ids_sql = (
        "if(role = 'meeting', array(vessel_id, met_vessel_id), array(vessel_id))"
    )
    return written(
        classified_df.withColumn("role", expr(role_sql))
        .dropna(subset=["vessel_id", "start_ts", "role"])
        .selectExpr(
            "region",
            *EVENT_ORDER,
            "role",
            "lon",
            "lat",
            "mpa_id",
            f"explode({vessel_ids_sql}) AS vessel_id",
        )
    )


def _assign_voyages(events_df: DataFrame) -> DataFrame:
    vessel_window = RangePartitionedWindow(
        events_df, ["vessel_id", "region"], EVENT_ORDER
    )
    vessel_window.add_running("ports", "sum", "int(role = 'port')")
    return vessel_window.rows.withColumn(
        "voyage", expr("ports - int(role = 'port')")
    ).drop("ports")


def _build_transfers(events_df: DataFrame) -> DataFrame:
    """Expand each encounter into two directed transfers from the sender's voyage to the receiver's (``taker``)."""
    grouped_encounters = events_df.filter("role = 'meeting'").groupBy(
        "region", *EVENT_ORDER
    )
    pairs_df = grouped_encounters.agg(
        expr("collect_list(struct(vessel_id, voyage)) AS two")
    )
    directed_df = pairs_df.selectExpr(
        "region",
        *EVENT_ORDER,
        "stack(2, two[0], two[1], two[1], two[0]) AS (giver, taker)",
    )
    return written(
        directed_df.selectExpr(
            "region", "giver.*", *EVENT_ORDER, "taker", "false AS is_due"
        )
    )


def _propagate_catches(catches_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Return every event at which a voyage gains catch, with the minimum ``transfers`` and its earliest ``source``."""
    spark = catches_df.sparkSession
    arrivals_path = new_scratch_path(spark, "arrivals")
    arrivals_df = written(catches_df, f"{arrivals_path}/transfers=0")
    for num_transfers in count(1):
        with JobScope():
            first_arrival_lookup = JoinLookup(
                arrivals_df.groupBy(VOYAGE_KEY).agg(
                    F.min(struct(EVENT_ORDER)).alias("first")
                ),
                VOYAGE_KEY,
            )
            is_due = coalesce(col("first") < struct(EVENT_ORDER), lit(False))
            updated_df = first_arrival_lookup.join(
                transfers_df.filter("NOT is_due"), "left"
            ).withColumn("is_due", is_due)
            previous_df, transfers_df = transfers_df, kept(
                written(updated_df.drop("first"))
            )
            delete_checkpoints(previous_df)
            if transfers_df.filter("is_due").isEmpty():
                break
            voyage_window = RangePartitionedWindow(
                arrivals_df.unionByName(
                    transfers_df.filter("is_due"), allowMissingColumns=True
                ),
                VOYAGE_KEY,
                EVENT_ORDER,
            )
            voyage_window.add_running("earliest", "min", "source")
            next_arrivals_df = voyage_window.rows.filter("is_due").selectExpr(
                "region", "taker.*", *EVENT_ORDER, "earliest AS source"
            )
            arrivals_df = written(
                next_arrivals_df, f"{arrivals_path}/transfers={num_transfers}"
            )
    return spark.read.schema(
        arrivals_df.withColumn("transfers", lit(0)).schema
    ).parquet(arrivals_path)
