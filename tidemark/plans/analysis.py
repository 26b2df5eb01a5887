"""Pipeline from raw tables to flags and alerts, for ad hoc queries that do not materialize every stage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.operators import anomalies, areas, features, rules, staging
from tidemark.operators.zones import ZoneClassifier
from tidemark.plans.area_index import AreaIndex
from tidemark.plans.warehouse import Warehouse
from tidemark.runtime import checkpoint_dataframe
from tidemark.settings import INDEX_FOLDER
from tidemark.sources.tables import read_table


class AnalysisPipeline:
    """Builds each stage lazily on first access and checkpoints stages that have multiple consumers.

    Classified events are as large as the input and are never materialized. With ``detailed``, ``activity`` retains
    the individual events matched to an area, for queries that need them as well as the features.
    """

    def __init__(
        self,
        raw_events: DataFrame,
        raw_effort: DataFrame,
        raw_areas: DataFrame,
        detailed: bool = False,
    ):
        self.raw_events = raw_events
        self.raw_effort = raw_effort
        self.raw_areas = raw_areas
        self._detailed = detailed

    @staticmethod
    def of_folder(
        spark: SparkSession, data_dir: str, detailed: bool = False
    ) -> AnalysisPipeline:
        """Create a pipeline over the raw tables in ``data_dir``. Only the tables that a query uses need to exist.

        If ``spark.tidemark.indexFolder`` is set, zones are loaded from the index stored there, which is first
        synced with the areas in ``data_dir``.
        """
        return _FolderAnalysisPipeline(spark, data_dir, detailed)

    @property
    def inputs(self) -> tuple[DataFrame, ...]:
        """The raw events, effort and areas."""
        return self.raw_events, self.raw_effort, self.raw_areas

    def within(self, regions: Sequence[str]) -> AnalysisPipeline:
        """Return a pipeline filtered to ``regions``. Regions are independent, so their results are unchanged."""
        region_filter = col("region").isin(list(regions))
        return AnalysisPipeline(
            *(df.filter(region_filter) for df in self.inputs), self._detailed
        )

    def with_activity(
        self, raw_events: DataFrame, raw_effort: DataFrame
    ) -> AnalysisPipeline:
        """Return a pipeline over different events and effort that reuses this pipeline's indexed areas."""
        pipeline = AnalysisPipeline(
            raw_events, raw_effort, self.raw_areas, self._detailed
        )
        pipeline.zones = self.zones
        return pipeline

    @cached_property
    def staged_events(self) -> DataFrame:
        """Flattened, typed events before deduplication."""
        return staging.stage_events(self.raw_events)

    @cached_property
    def staged_effort(self) -> DataFrame:
        """The effort reports that identify a vessel."""
        return staging.stage_effort(self.raw_effort)

    @cached_property
    def staged_areas(self) -> DataFrame:
        """The area features with their valid polygons."""
        return staging.stage_areas(self.raw_areas)

    @cached_property
    def current_events(self) -> DataFrame:
        """The latest version of each event per region."""
        return staging.current_events(self.staged_events)

    @cached_property
    def current_places(self) -> DataFrame:
        """Like ``current_events``, but without the vessel columns, so it is cheaper to compute."""
        return staging.current_places(self.staged_events)

    @cached_property
    def polygons(self) -> DataFrame:
        """The simplified area polygons with their edge buffer."""
        return areas.buffer_polygons(self.staged_areas)

    @cached_property
    def zones(self) -> ZoneClassifier:
        """The zone classifier built from the buffered polygons."""
        return ZoneClassifier(self.polygons)

    @cached_property
    def classified(self) -> DataFrame:
        """The current events with their zone and area."""
        return self.zones.classify(self.current_events, like=self.staged_events)

    @cached_property
    def activity(self) -> DataFrame:
        """The classified events, aggregated per vessel and area."""
        return checkpoint_dataframe(
            features.aggregate_vessel_activity(self.classified, self._detailed)
        )

    @cached_property
    def mart(self) -> DataFrame:
        """Hours and event counts per region and vessel."""
        return features.vessel_mart(self.activity, self.staged_effort)

    @cached_property
    def features(self) -> DataFrame:
        """The eight features per region and vessel."""
        return checkpoint_dataframe(
            features.vessel_features(self.activity, self.staged_effort)
        )

    @cached_property
    def flags(self) -> DataFrame:
        """Each vessel's flags and reasons."""
        return rules.apply_rules(self.features).select(
            *features.VESSEL_KEY, "flags", "reasons"
        )

    @cached_property
    def alerts(self) -> DataFrame:
        """One alert per flagged vessel that came near an area."""
        events = (
            self.activity.withColumnRenamed("last_start", "start_ts")
            if self._detailed
            else self.classified
        )
        return anomalies.build_anomalies(events, self.flags)


class _FolderAnalysisPipeline(AnalysisPipeline):
    """A pipeline that reads each raw table lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str, detailed: bool):
        self._spark = spark
        self._open = partial(read_table, spark, data_dir)
        self._detailed = detailed

    @cached_property
    def raw_events(self) -> DataFrame:
        return self._open("raw_events")

    @cached_property
    def raw_effort(self) -> DataFrame:
        return self._open("raw_fishing_effort")

    @cached_property
    def raw_areas(self) -> DataFrame:
        return self._open("raw_mpas")

    @cached_property
    def zones(self) -> ZoneClassifier:
        index_dir = self._spark.conf.get(INDEX_FOLDER, None)
        if not index_dir:
            return ZoneClassifier(self.polygons)
        index = AreaIndex(Warehouse(self._spark, f"{index_dir}/query_index"))
        index.follow_table(self.raw_areas)
        return index.zones()
