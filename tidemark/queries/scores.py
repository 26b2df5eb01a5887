"""Queries that score and rank vessels and areas.

The listing queries at the end of this module rank by the baseline scorer, so their results are easy to reproduce.
The underlying operators in ``tidemark.operators.views`` also work on a warehouse's isolation forest results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import scoring, views
from tidemark.operators.features import VESSEL_KEY
from tidemark.operators.forest import forest_scores
from tidemark.plans import loading, models
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.warehouse import Warehouse
from tidemark.queries import DEFAULT_REGION
from tidemark.runtime import run_concurrently
from tidemark.sources.tables import read_catalog, read_landed_files, read_table


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's outlier score relative to the other vessels in its region."""
    raw_scores = forest_scores(AnalysisPipeline.of_folder(spark, data_dir).features)
    return scoring.normalize_scores(raw_scores.select(*VESSEL_KEY, "raw_score"))


def score_vessels(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    regions: Sequence[str] | None = None,
    as_json: bool = False,
) -> DataFrame:
    """Write each vessel's risk score, flags and reasons. If ``as_json`` is set, also export the table as JSON."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    warehouse = Warehouse(spark, store)
    table = warehouse.vessel_results
    table.rebuild(
        scoring.score_vessels(pipeline.features),
        [pipeline.raw_events, pipeline.raw_effort],
        regions,
    )
    if as_json:
        warehouse.vessel_exports.replace(table.read())
    return warehouse.vessel_exports.read() if as_json else table.read()


def score_areas(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Write and rank the area scores. An area's score is the mean risk of the vessels active in or near it."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    table = Warehouse(spark, store).area_scores
    area_scores = scoring.score_areas(
        pipeline.activity, scoring.score_vessels(pipeline.features)
    )
    table.rebuild(area_scores, [pipeline.raw_events], regions)
    return scoring.rank_areas(table.read())


def forest_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's outlier score with five random seeds, to distinguish stable scores from noise."""
    return scoring.measure_seed_stability(
        AnalysisPipeline.of_folder(spark, data_dir).features
    )


def explain_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution of each of the eight features to each vessel's outlier score."""
    return scoring.explain_scores(AnalysisPipeline.of_folder(spark, data_dir).features)


def score_with_saved_forest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save forests fitted on the raw tables, load the landed files, and score the updated data without refitting."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    warehouse = Warehouse(spark, store)
    catalog = read_catalog(spark, data_dir)
    files = read_landed_files(spark, data_dir)

    def load_raw_tables() -> None:
        loading.import_tables(warehouse, data_dir, ["raw_events", "raw_fishing_effort"])
        loading.load_events(warehouse, catalog, files)
        loading.load_effort(warehouse, catalog, files)

    run_concurrently(
        spark,
        lambda: models.save_forests(warehouse, pipeline.features),
        load_raw_tables,
    )
    updated_pipeline = pipeline.with_activity(
        warehouse.raw_events.read(), warehouse.raw_effort.read()
    )
    return models.score_with_saved_forests(warehouse, updated_pipeline.features)


def _compute_baseline_scores(pipeline: AnalysisPipeline) -> DataFrame:
    return scoring.score_vessels(pipeline.features, scoring.baseline_scores)


def baseline_vessel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vessels with the sum of their features instead of the isolation forest, as an audit baseline."""
    vessel_scores = _compute_baseline_scores(
        AnalysisPipeline.of_folder(spark, data_dir)
    )
    return vessel_scores.select(
        *VESSEL_KEY, "raw_score", "anomaly_score", "score", "flags", "reasons"
    )


def list_vessels(
    spark: SparkSession,
    data_dir: str,
    region: str = DEFAULT_REGION,
    min_score: float = 10,
    limit: int = 50,
    offset: int = 2,
) -> DataFrame:
    """Return one page of a region's vessels, filtered by ``min_score`` and ordered by descending risk score."""
    catalog = read_catalog(spark, data_dir).only([region])
    vessel_scores = _compute_baseline_scores(
        AnalysisPipeline.of_folder(spark, data_dir).within(catalog.names)
    )
    return views.list_vessels(vessel_scores, catalog, region, min_score, limit, offset)


def top_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk vessels in each region."""
    return views.top_vessels(
        _compute_baseline_scores(AnalysisPipeline.of_folder(spark, data_dir))
    )


def vessel_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current result for each vessel in the alert log, using a scratch table sorted by vessel id."""
    results_table = Warehouse(spark).vessel_results
    results_table.replace(
        _compute_baseline_scores(AnalysisPipeline.of_folder(spark, data_dir))
    )
    return views.vessel_detail(
        results_table.read(), read_table(spark, data_dir, "anomaly_log")
    )


def rank_areas(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION
) -> DataFrame:
    """Rank a region's areas by risk score."""
    catalog = read_catalog(spark, data_dir).only([region])
    pipeline = AnalysisPipeline.of_folder(spark, data_dir).within(catalog.names)
    return views.list_areas(
        scoring.score_areas(pipeline.activity, _compute_baseline_scores(pipeline)),
        catalog,
        region,
    )


def area_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by risk score across all regions, including each area's rank within its region."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    return views.area_leaderboard(
        scoring.score_areas(pipeline.activity, _compute_baseline_scores(pipeline))
    )


def area_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's score with its region's five highest-risk vessels."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    vessel_scores = _compute_baseline_scores(pipeline)
    return views.area_detail(
        scoring.score_areas(pipeline.activity, vessel_scores), vessel_scores
    )
