"""Tests that serving views and log maintenance scan only the data they need, regardless of table size."""

import random

import pytest

from tests.builders import make_catalog, frame, logged_alert
from tests.compare import collect_records, sum_scan_metric, collect_tuples
from tidemark import schemas
from tidemark.functions import curve
from tidemark.operators import scoring, views
from tidemark.operators.anomalies import decode_reasons
from tidemark.paths import SharedPath
from tidemark.plans.serving import ResultViews
from tidemark.sinks import ranged_log
from tidemark.sinks.region_table import PAGE_ROWS

REGIONS = ["east", "north", "south", "west"]


@pytest.fixture
def catalog(spark):
    return make_catalog(
        spark,
        *REGIONS,
        "quiet",
        arctic={"bbox": [-30.0, 70.0, 10.0, 90.0], "resolution": 4},
    )


@pytest.fixture
def results(warehouse, catalog, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    return ResultViews(warehouse, catalog)


def alerts(spark, rows):
    return frame(
        spark, [logged_alert(*row) for row in rows], schemas.ANOMALY_LOG
    ).coalesce(1)


def test_scanned_file_count_stays_constant_as_log_grows_tenfold(
    spark, warehouse, catalog, results
):
    log, file_counts = warehouse.anomaly_log, []
    log.append(alerts(spark, [(0, "quiet")]))
    for run in range(10):
        log.append(
            alerts(spark, [(1 + 240 * run + n, REGIONS[n // 60]) for n in range(240)]),
            f"run{9 - run}",
        )
        if run in (0, 9):
            file_counts.append(
                [
                    sum_scan_metric(view, "numFiles")
                    for view in (results.alerts("north"), results.feed())
                ]
            )
    assert file_counts == [[1, 3], [1, 3]]
    assert collect_records(results.feed()) == collect_records(
        views.combined_feed(log.read(), catalog)
    )
    for region in ("north", "quiet", "arctic"):
        assert collect_records(results.alerts(region, 200)) == collect_records(
            views.latest_anomalies(log.read(), catalog, region, 200)
        )


def test_alerts_scan_only_last_parquet_pages_of_large_batch(spark, warehouse, results):
    column_exprs = (
        "id",
        "'north' AS region",
        "'v' AS vessel_id",
        "0 AS lon",
        "0 AS lat",
        "NULL AS ts",
        "'[]' AS reasons",
    )
    warehouse.anomaly_log.append(
        spark.range(100_000).selectExpr(*column_exprs).repartition(2)
    )
    assert sum_scan_metric(results.alerts("north")) <= 4 * PAGE_ROWS


def test_log_loses_no_rows_with_out_of_order_ids_gaps_and_interrupted_write(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ranged_log, "DEPTH", 4)
    rng, log = random.Random(8), warehouse.anomaly_log
    rows = [
        (n, rng.choice([*REGIONS, "north", None]))
        for n in rng.sample(range(-50, 500), 120)
    ]
    rows.sort(key=lambda row: row[0] + rng.gauss(0, 40))

    def assert_log_complete(stored_rows):
        assert log.highest_id() == max(stored_rows)[0]
        assert log.row_counts(["north"]) == {
            "north": sum(region == "north" for _, region in stored_rows)
        }
        for region_limit, total_limit in ((1, None), (4, 6), (30, None)):
            latest_per_region = [
                row
                for name in REGIONS
                for row in sorted(row for row in stored_rows if row[1] == name)[
                    -region_limit:
                ]
            ]
            expected = sorted(latest_per_region, reverse=True)[:total_limit]
            assert set(expected) <= set(
                collect_tuples(
                    log.newest(REGIONS, region_limit, total_limit), "id", "region"
                )
            )

    for offset in (40, 0, 80, 20):
        log.append(alerts(spark, rows[offset : offset + 20]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(SharedPath, "write_text", None)
        log.append(alerts(spark, rows[100:]))
    assert_log_complete(rows[:60] + rows[80:])
    log.append(alerts(spark, rows[60:80]))
    assert_log_complete(rows)
    assert len(log.newest(["north"], 1).inputFiles()) < len(log.batches())


def test_z_order_ranges_cover_rectangle_with_bounded_overhead(spark):
    cells_df = spark.range(128 * 128).selectExpr(
        "id % 128 - 64 AS x", "id div 128 - 64 AS y"
    )
    indexed_cells = collect_tuples(
        cells_df.selectExpr("x", "y", f"{curve.z_order_sql('x', 'y')} AS place")
    )
    rng = random.Random(2)
    for _ in range(30):
        x_range, y_range = (range(*sorted(rng.sample(range(-64, 65), 2))) for _ in "xy")
        z_ranges = curve.get_covering_ranges(x_range, y_range)
        z_values = [z for x, y, z in indexed_cells if x in x_range and y in y_range]
        assert len(z_ranges) <= 16 and all(
            any(first <= z <= last for first, last in z_ranges) for z in z_values
        )
        assert sum(last - first + 1 for first, last in z_ranges) <= 2 * (
            len(x_range) + 4
        ) * (len(y_range) + 4)


def test_hotspot_view_scans_only_cells_near_viewport(
    spark, warehouse, catalog, results
):
    cell_id_expr = "concat(id % 500 - 250, ':', id div 500 - 250) AS cell_id"
    cells_df = spark.range(500 * 500).selectExpr(cell_id_expr, "id AS intensity")
    polar_cells_df = spark.range(40 * 90).selectExpr(
        "concat(id % 40 - 480, ':', id div 40 + 850)", "id", "'arctic'"
    )
    warehouse.hotspots.replace(
        cells_df.selectExpr("*", "'north' AS region").union(polar_cells_df)
    )
    for region, viewport in [
        ("north", (-1, -0.5, 0.7, 1)),
        ("north", (5, 5, 5.2, 5.2)),
        ("arctic", (-40, 85, 30, 90)),
    ]:
        expected = collect_records(
            views.hotspots_in_view(warehouse.hotspots.read(), catalog, region, viewport)
        )
        assert (
            expected and collect_records(results.hotspots(region, viewport)) == expected
        )
        assert (
            sum_scan_metric(results.hotspots(region, viewport), column="cell_id")
            <= len(expected) + 16 * PAGE_ROWS
        )


def test_vessel_lookup_skips_unrelated_parquet_pages(spark, warehouse, results):
    score_exprs = (
        "0 AS anomaly_score",
        "id AS score",
        "array() AS flags",
        "array() AS reasons",
        "NULL AS last_seen",
    )
    key_exprs = "'north' AS region", "md5(string(id)) AS vessel_id"
    vessels_df = spark.range(400_000, numPartitions=8).selectExpr(
        *key_exprs, *score_exprs
    )
    warehouse.vessel_results.replace(vessels_df)
    lookup_ids_df = frame(
        spark,
        collect_tuples(vessels_df.filter("score % 100000 = 7"), "vessel_id"),
        "vessel_id string",
    )
    single_lookup_df = results.vessel(lookup_ids_df.first().vessel_id)
    assert (
        single_lookup_df.count() == 1
        and sum_scan_metric(single_lookup_df) <= 2 * PAGE_ROWS
        and sum_scan_metric(results.vessel("7 unknown")) <= PAGE_ROWS
    )
    multi_lookup_df = views.vessel_detail(
        warehouse.vessel_results.read(), lookup_ids_df
    )
    assert (
        multi_lookup_df.count() == 4
        and sum_scan_metric(multi_lookup_df) <= 20 * PAGE_ROWS
    )
    assert (
        views.vessel_detail(
            warehouse.vessel_results.read(), vessels_df.filter("score < 600")
        ).count()
        == 600
    )


def test_rank_areas_splits_region_across_partitions_and_preserves_ties(
    spark, as_if_large
):
    rng = random.Random(6)
    regions = ["north"] * 5 + ["south"]
    rows = [
        (rng.choice(regions), str(n), rng.randint(0, 40) + rng.random() * 1e-9)
        for n in range(400)
    ]
    ranked_df = scoring.rank_areas(
        frame(spark, rows, "region string, mpa_id string, score double")
    )
    higher_score_counts = [
        sum(other[0] == row[0] and round(other[2]) > round(row[2]) for other in rows)
        for row in rows
    ]
    assert collect_tuples(ranked_df) == sorted(
        (*row, count + 1) for row, count in zip(rows, higher_score_counts)
    )
    assert max(
        collect_tuples(
            ranked_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    ) < (150,)
