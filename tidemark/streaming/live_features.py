"""Vessel features maintained incrementally from a stream of new, duplicate and updated events.

Three streaming queries are chained through logs. Each keeps its running values in Spark's keyed state, so a
micro-batch only touches the keys it contains:

1. Per event, emit the new current version with weight 1 and retract the superseded version with weight -1.
2. Sum these changes per vessel, and compare gaps with sightings per vessel, area and day.
3. Per vessel, roll up the daily aggregates into a reappearance count.

Grouping by day spreads a skewed vessel id across tasks. The last stage receives one row per vessel, area and day.
All three queries are aggregations and use RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    current_timestamp,
    expr,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tidemark import schemas
from tidemark.functions.barrier import pushdown_barrier
from tidemark.operators import staging
from tidemark.operators.features import EVENT_COUNTS, VESSEL_KEY, VISIT_KEY
from tidemark.operators.rules import apply_rules
from tidemark.operators.skew import deduplicate_within_partitions
from tidemark.operators.zones import ZoneClassifier
from tidemark.sinks.logs import BatchLog, UpsertTable
from tidemark.streaming.job import (
    POLL_INTERVAL,
    EventClassificationJob,
    QueryChain,
    StreamJob,
    recompute_replayed_batch,
)

# State holds one row per event and would outgrow the heap. Tracking its row count would add a read to every write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_COUNT_COLUMNS = ("effort_reports", *EVENT_COUNTS)

# `moment` is the end time of a gap at an area, or the start time of any other event there (a sighting).
# Rows without an area hold the vessel-level hours and counts instead.
_CHANGE_SCHEMA = f"""
    region string, vessel_id string, mpa_id string, moment timestamp_ntz, is_sighting boolean, events bigint,
    hours double, {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)}"""
_DAILY_AGGREGATE_SCHEMA = (
    "mpa_id string, day int, gaps bigint, sightings bigint, answered bigint, edits int"
)
_AGGREGATE_SCHEMA = f"region string, vessel_id string, revision bigint, hours double, counts array<bigint>, {_DAILY_AGGREGATE_SCHEMA}"

_OBSERVATIONS_EXPR = "collect_list(nvl2(moment, struct(moment, is_sighting, -events AS withdrawn), NULL))"

# Count gaps confirmed by a later sighting on the same day. In descending time order, retractions sort before the
# sightings they cancel, so the running sighting count first exceeds 0 at the latest unretracted sighting.
_CONFIRMED_GAPS_EXPR = f"""
    aggregate(
        sort_array({_OBSERVATIONS_EXPR}, false),
        struct(0L AS seen, 0L AS gaps),
        (so_far, own) -> struct(
            so_far.seen - if(own.is_sighting AND so_far.seen <= 0, own.withdrawn, 0) AS seen,
            so_far.gaps - if(NOT own.is_sighting AND so_far.seen > 0, own.withdrawn, 0) AS gaps)
    ).gaps"""

# Every change to a day except an added sighting is an edit. Between edits, `seen` and `answered` never decrease, so
# a day's maximum outcome is also its latest, and a sighting that changes neither does not grow the vessel's state.
_EDIT_COUNT_EXPR = f"size(filter({_OBSERVATIONS_EXPR}, own -> NOT own.is_sighting OR own.withdrawn > 0))"
_DAILY_OUTCOME_EXPR = "nvl2(mpa_id, struct(mpa_id, day, edits, sightings > 0 AS seen, answered, gaps), NULL)"

# Per area, count the confirmed gaps on the last day with a sighting, plus all gaps on earlier days.
_REAPPEARANCE_COUNT_EXPR = """
    aggregate(
        sort_array(outcomes, false),
        struct(string(NULL) AS mpa_id, 0 AS day, false AS seen, 0L AS gaps),
        (later, own) -> CASE
            WHEN NOT own.mpa_id <=> later.mpa_id
            THEN struct(own.mpa_id AS mpa_id, own.day AS day, own.seen AS seen, later.gaps + own.answered AS gaps)
            WHEN own.day = later.day THEN later
            ELSE struct(
                own.mpa_id AS mpa_id, own.day AS day, own.seen OR later.seen AS seen,
                later.gaps + if(later.seen, own.gaps, own.answered) AS gaps) END
    ).gaps"""


class LiveVesselFeatures(EventClassificationJob):
    """Keeps each vessel's features and flags consistent with a batch run over all events received so far.

    When an event version is superseded, its contribution is retracted. Vessels with no events or effort have no row.
    """

    settings = _ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: ZoneClassifier,
        raw_effort: DataFrame,
        past_events: DataFrame | None = None,
    ):
        super().__init__(spark, folder, zones, past_events)
        self._effort = staging.stage_effort(raw_effort)
        self._changes = BatchLog(self.folder / "changes", _CHANGE_SCHEMA)
        self._tallies = RunningAggregates(spark, str(self.folder / "tallies"))
        self._vessels = VesselTotals(spark, str(self.folder / "totals"))

    def start(self, source: DataFrame, interval: str = POLL_INTERVAL) -> QueryChain:
        """Run all three queries until the returned chain is stopped."""
        return QueryChain(
            StreamJob.start(job, input_df, interval)
            for job, input_df in self._steps(source)
        )

    def catch_up(self, source: DataFrame) -> None:
        """Process all available data through the three queries in order, then stop."""
        for job, input_df in self._steps(source):
            StreamJob.catch_up(job, input_df)

    def _steps(self, source: DataFrame) -> list[tuple[StreamJob, DataFrame]]:
        return [
            (self, source),
            (self._tallies, self._changes.stream()),
            (self._vessels, self._tallies.log.stream()),
        ]

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
        version = struct(
            staging.version_sort_key().alias("rank"), "mpa_id", "proximity_zone"
        )
        arrival = struct(version.alias("version"), current_timestamp().alias("at"))
        classified_events = self.classified(source).drop(
            "source_type", "vessel_name", "vessel_type"
        )
        return (
            deduplicate_within_partitions(classified_events)
            .select("event_id", "region", arrival.alias("arrival"))
            .groupBy("event_id", "region")
            .agg(collect_set("arrival").alias("arrivals"))
            .selectExpr(
                "region",
                "array_min(arrivals.version) AS new",
                "array_min(filter(arrivals, arrival -> arrival.at != current_timestamp()).version) AS old",
            )
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )

    def store_batch(self, versions: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's additions and retractions. Effort is static, so only the first batch includes it."""
        if self._changes.has(batch_id):
            recompute_replayed_batch(versions)
        effort = self._effort.selectExpr(
            *VESSEL_KEY, "fishing_hours AS hours", "1L AS effort_reports"
        )
        changes = _build_change_rows(versions).unionByName(
            effort.filter(lit(batch_id == 0)), allowMissingColumns=True
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("events", "hours", *_COUNT_COLUMNS)
        )
        self._changes.append(
            changes.groupBy(*VISIT_KEY, "moment", "is_sighting").agg(*sum_exprs),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._vessels.read()


class RunningAggregates(StreamJob):
    """Aggregates the change log per vessel and per (vessel, area, day), and logs the aggregates each batch updates."""

    settings = _ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = BatchLog(self.folder / "rows", _AGGREGATE_SCHEMA)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            source.groupBy(
                *VISIT_KEY, expr("coalesce(unix_date(date(moment)), 0) AS day")
            )
            .agg(
                expr("coalesce(sum(hours), 0) AS hours"),
                array(
                    *(expr(f"coalesce(sum({name}), 0)") for name in _COUNT_COLUMNS)
                ).alias("counts"),
                expr("sum(if(NOT is_sighting, events, 0)) AS gaps"),
                expr("sum(if(is_sighting, events, 0)) AS sightings"),
                expr(_CONFIRMED_GAPS_EXPR).alias("answered"),
                expr(_EDIT_COUNT_EXPR).alias("edits"),
            )
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )

    def store_batch(self, aggregates: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's aggregates to the log. For each key, the highest ``revision`` is current."""
        if self.log.has(batch_id):
            recompute_replayed_batch(aggregates)
        self.log.append(aggregates.withColumn("revision", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self.log.read().drop("batch")


class VesselTotals(StreamJob):
    """Rolls up each vessel's aggregates into features and flags, and upserts the vessels each batch updates."""

    settings = _ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = UpsertTable(
            self.folder / "rows",
            f"{schemas.VESSEL_FEATURES}, flags array<string>",
            VESSEL_KEY,
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        count_exprs = (
            f"latest.counts[{index}] AS {name}"
            for index, name in enumerate(_COUNT_COLUMNS)
        )
        return (
            source.groupBy(*VESSEL_KEY)
            .agg(
                expr(
                    "max(nvl2(mpa_id, NULL, struct(revision, hours, counts))) AS latest"
                ),
                expr(f"collect_set({_DAILY_OUTCOME_EXPR}) AS outcomes"),
            )
            .withColumn(
                "dark_then_reappear_count",
                pushdown_barrier(expr(_REAPPEARANCE_COUNT_EXPR)),
            )
            .selectExpr(
                *VESSEL_KEY,
                "latest.hours AS total_fishing_hours",
                *count_exprs,
                "dark_then_reappear_count",
            )
            .transform(apply_rules)
            .withColumn(
                "deleted",
                expr(
                    "effort_reports + events_inside + events_edge + events_outside = 0"
                ),
            )
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )

    def store_batch(self, vessel_features: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's vessel features. The write is idempotent."""
        if self._table.changes.has(batch_id):
            recompute_replayed_batch(vessel_features)
        self._table.upsert(vessel_features, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def _build_change_rows(versions: DataFrame) -> DataFrame:
    """Emit a count delta row for each added or retracted version, plus an observation row if it has a ``moment``."""
    moment_expr = "nvl2(mpa_id, if(event_type = 'gap', end_ts, start_ts), NULL)"
    return (
        versions.filter("NOT new <=> old")
        .selectExpr("region", "stack(2, 1L, new, -1L, old) AS (events, version)")
        .select(
            "region",
            "events",
            "version.rank.*",
            "version.mpa_id",
            "version.proximity_zone",
        )
        .filter("vessel_id IS NOT NULL")
        .withColumn(
            "moment", expr(f"explode(array_distinct(array(NULL, {moment_expr})))")
        )
        .selectExpr(
            *VESSEL_KEY,
            "nvl2(moment, mpa_id, NULL) AS mpa_id",
            "moment",
            "nvl2(moment, event_type != 'gap', NULL) AS is_sighting",
            "events",
            *(
                f"if(moment IS NULL AND {condition}, events, 0) AS {name}"
                for name, condition in EVENT_COUNTS.items()
            ),
        )
    )
