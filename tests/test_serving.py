import pytest

from tests.builders import make_catalog, day, frame, logged_alert
from tests.compare import collect_tuples
from tidemark import schemas
from tidemark.plans.serving import ResultViews
from tidemark.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("store")))
    vessels = [
        ("north", "v1", 0.0, 30.0),
        ("north", "v2", 0.0, 90.0),
        ("south", "v1", 0.0, 70.0),
    ]
    areas = [
        ("north", "1", 1, 1, 0.0, 30.0),
        ("north", "2", 1, 1, 0.0, 90.0),
        ("south", "1", 1, 1, 0.0, 70.0),
    ]
    warehouse.vessel_results.replace(frame(spark, vessels, schemas.VESSEL_RESULTS))
    warehouse.area_scores.replace(frame(spark, areas, schemas.AREA_SCORES))
    warehouse.hotspots.replace(
        frame(spark, [("north", "0:0", 1), ("north", "99:0", 5)], schemas.HOTSPOTS)
    )
    warehouse.anomaly_log.append(
        frame(spark, [logged_alert(1), logged_alert(2, "south")], schemas.ANOMALY_LOG)
    )
    warehouse.run_history.append(
        frame(spark, [("north", 2, 1, 9.0, True, day(1), "a")], schemas.RUN_HISTORY)
    )
    return ResultViews(warehouse, make_catalog(spark, "north", "south"))


def test_lookups_default_to_first_region(results):
    assert collect_tuples(results.vessel("v1"), "region", "score") == [("north", 30)]
    assert collect_tuples(results.vessel("v1", "south"), "score") == [(70,)]
    assert collect_tuples(results.area("1"), "region", "top_vessels.vessel_id") == [
        ("north", ["v2", "v1"])
    ]
    assert collect_tuples(results.area("1", "south"), "score") == [(70,)]
    assert results.vessel("unknown").isEmpty() and results.area("unknown").isEmpty()


def test_list_views_are_sorted(results):
    assert [row.vessel_id for row in results.vessels("north").collect()] == ["v2", "v1"]
    assert [row.mpa_id for row in results.areas("north").collect()] == ["2", "1"]
    assert [(row.score, row.area_rank) for row in results.areas().collect()] == [
        (90, 1),
        (70, 1),
        (30, 2),
    ]
    assert [row.intensity for row in results.hotspots("north").collect()] == [5, 1]
    assert [row.id for row in results.alerts("north").collect()] == [1]
    assert [row.id for row in results.feed().collect()] == [2, 1]
    assert (
        collect_tuples(results.gauges(), "failed")
        == collect_tuples(results.trends(), "all_regions_anomalies")
        == [(1,)]
    )


@pytest.mark.parametrize("view", ["vessels", "areas", "hotspots", "alerts"])
def test_unknown_region_is_rejected(results, view):
    with pytest.raises(ValueError, match="not configured"):
        getattr(results, view)("nowhere")
