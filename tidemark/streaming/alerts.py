"""Alerts raised from a stream of raw events. Duplicates of an event are evaluated independently.

Events can arrive months late, so neither job uses a watermark. No event is dropped and no alert is
raised twice, but state grows with the number of events in and near areas.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.features import VISIT_KEY
from tidemark.operators.skew import first_sightings
from tidemark.sinks.logs import BatchLog
from tidemark.streaming.job import (
    ParquetAppendJob,
    EventClassificationJob,
    recompute_replayed_batch,
)

_GAP_SCHEMA = "region string, vessel_id string, mpa_id string, gap_event_id string"

# `moment` is in epoch microseconds: the end of a gap or, when gap_event_id is null, the start of any other event.
_OBSERVATION_SCHEMA = f"{_GAP_SCHEMA}, moment bigint, lane int"
# Spark cannot shuffle a stateful function's output until it has been projected, so `lane` is included to be dropped.
_CONFIRMED_GAP_SCHEMA = f"{_GAP_SCHEMA}, lane int"
_VISIT_STATE_SCHEMA = (
    "seen_at bigint, waiting_ids array<string>, waiting_ends array<bigint>"
)
_NEVER_SEEN = -(2**63)
_PENDING_LANE = -1


class ZoneAlerts(EventClassificationJob, ParquetAppendJob):
    """Raises one alert per event, area and zone, in the first batch where the event appears in or near the area."""

    schema = "region string, event_id string, mpa_id string, proximity_zone string"

    def transform(self, source_df: DataFrame) -> DataFrame:
        nearby_df = self.classified(source_df).where("mpa_id IS NOT NULL")
        return first_sightings(
            nearby_df.select("region", "event_id", "mpa_id", "proximity_zone")
        )


class ReappearanceAlerts(EventClassificationJob):
    """Raises an alert for a gap at an area as soon as the vessel is known to have been there after the gap ended.

    Keyed state holds, per vessel and area, the latest sighting and the pending gaps that ended after it. A batch
    accesses only the state of its own keys. To limit skew from a hot vessel id, each task emits only its latest
    sighting, and the gaps that this sighting confirms are salted with the task's partition id (``lane``).
    """

    @property
    def alerts(self) -> BatchLog:
        """The log of alerts, stored per batch."""
        return BatchLog(self.folder / "alerts", _GAP_SCHEMA)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        event_time_sql = "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', if(event_type = 'gap', end_ts, start_ts))"
        return (
            self.classified(source_df)
            .selectExpr(
                *VISIT_KEY,
                "if(event_type = 'gap', event_id, NULL) AS gap_event_id",
                f"{event_time_sql} AS moment",
            )
            .dropna(subset=[*VISIT_KEY, "moment"])
            .mapInPandas(_preaggregate_sightings, _OBSERVATION_SCHEMA)
            .groupBy(*VISIT_KEY, "lane")
            .applyInPandasWithState(
                _confirm_gaps,
                _CONFIRMED_GAP_SCHEMA,
                _VISIT_STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .drop("lane")
            .dropDuplicates()
            .writeStream.foreachBatch(self.store_batch)
        )

    def store_batch(self, alerts_df: DataFrame, batch_id: int) -> None:
        """Write the alerts of one micro-batch idempotently."""
        if self.alerts.has(batch_id):
            recompute_replayed_batch(alerts_df)
        self.alerts.append(alerts_df, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch")


def _preaggregate_sightings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the gaps and the latest sighting per vessel and area, and assign each row its salt (``lane``)."""
    for pdf in batches:
        sorted_pdf = pdf.sort_values(
            ["moment", "gap_event_id"], ascending=False, na_position="first"
        )
        is_sighting = sorted_pdf["gap_event_id"].isna()
        sightings_since = is_sighting.groupby(
            [sorted_pdf[key] for key in VISIT_KEY]
        ).cumsum()
        sorted_pdf["lane"] = _PENDING_LANE
        sorted_pdf.loc[~is_sighting & (sightings_since > 0), "lane"] = (
            TaskContext.get().partitionId()
        )
        yield sorted_pdf[~is_sighting | (sightings_since == 1)].drop_duplicates()


def _confirm_gaps(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the confirmed gaps of one vessel and area, and keep the pending ones in state."""
    *visit_key, salt = key
    last_seen_at, pending_ids, pending_ends = (
        state.get if state.exists else (_NEVER_SEEN, [], [])
    )
    gap_ends = dict(zip(pending_ids, pending_ends))
    for pdf in batches:
        for gap_id, event_time in zip(
            pdf["gap_event_id"].tolist(), pdf["moment"].tolist()
        ):
            if isinstance(gap_id, str):
                gap_ends[gap_id] = min(event_time, gap_ends.get(gap_id, event_time))
            else:
                last_seen_at = max(last_seen_at, event_time)
    pending_gaps = {}
    if salt == _PENDING_LANE:
        pending_gaps = {
            gap_id: end for gap_id, end in gap_ends.items() if end > last_seen_at
        }
        state.update((last_seen_at, list(pending_gaps), list(pending_gaps.values())))
    if confirmed_ids := gap_ends.keys() - pending_gaps.keys():
        yield pd.DataFrame(
            [(*visit_key, gap_id, salt) for gap_id in confirmed_ids],
            columns=[*VISIT_KEY, "gap_event_id", "lane"],
        )
