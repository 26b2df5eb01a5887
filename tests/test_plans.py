"""Tests for the physical plans of event processing, which determine whether the jobs scale."""

import re

import pytest

from tidemark.operators import anomalies, features, views
from tidemark.operators.skew import repartition_small_scan
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.queries import inputs
from tidemark.sources.tables import read_catalog, read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def classified(spark, data_dir):
    return AnalysisPipeline.of_folder(spark, data_dir).classified


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_events_are_shuffled_once_and_unused_nested_fields_are_pruned(
    classified, plan_of
):
    plan = plan_of(features.aggregate_vessel_activity(classified))
    agg_exchange, dedup_exchange = re.findall(
        r"Exchange hashpartitioning\((\w+).*\n.*- (\w+)", plan
    )
    assert (agg_exchange[1], dedup_exchange) == (
        "HashAggregate",
        ("event_id", "WindowGroupLimit"),
    )
    assert "vessel:struct<id:string,flag:string>" in plan


def test_area_filter_does_not_duplicate_geometry_expression(classified, plan_of):
    assert (
        plan_of(anomalies.latest_near_event(classified)).count("transform(entries") == 1
    )


def test_scan_is_repartitioned_only_with_fewer_partitions_than_cores(spark, plan_of):
    num_cores = spark.sparkContext.defaultParallelism
    for num_partitions in (1, num_cores):
        plan = plan_of(
            repartition_small_scan(spark.range(100, numPartitions=num_partitions), "id")
        )
        assert ("hashpartitioning" in plan) == (num_partitions < num_cores)


def test_list_vessels_prunes_partitions_by_region(spark, data_dir, warehouse, plan_of):
    score_exprs = "1D AS anomaly_score, 1D AS score, array() AS flags, array() AS reasons, NULL AS last_seen".split(
        ", "
    )
    warehouse.vessel_results.replace(
        inputs.stage_effort(spark, data_dir).selectExpr("*", *score_exprs)
    )
    plan = plan_of(
        views.list_vessels(
            warehouse.vessel_results.read(), read_catalog(spark, data_dir), "amber_bank"
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*amber_bank", plan)
