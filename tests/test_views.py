import pytest

from tests.builders import make_catalog, day, frame, logged_alert
from tests.compare import collect_mapping, collect_tuples
from tidemark import schemas
from tidemark.operators import anomalies, views


@pytest.fixture(scope="module")
def catalog(spark):
    return make_catalog(spark, "north", "south")


@pytest.fixture(scope="module")
def vessels(spark):
    rows = [
        {"region": "north", "vessel_id": f"v{i:04d}", "score": 90 - i // 20 + i * 1e-10}
        for i in range(1300)
    ]
    return frame(
        spark,
        [*rows, {"region": "south", "vessel_id": "v0001", "score": 100.0}],
        schemas.VESSEL_RESULTS,
    )


@pytest.mark.parametrize(
    ("offset", "expected"),
    [(0, [0, 1, 2]), (19, [19, 20, 21]), (1218, [1218, 1219]), (5000, [])],
)
def test_list_vessels_paginates_by_rounded_score_then_id(
    vessels, catalog, offset, expected
):
    page_df = views.list_vessels(
        vessels, catalog, "north", min_score=30, limit=3, offset=offset
    )
    assert [(row.place, row.vessel_id) for row in page_df.collect()] == [
        (i + 1, f"v{i:04d}") for i in expected
    ]


@pytest.mark.parametrize(
    "bad", [{"region": "North"}, {"limit": 0}, {"limit": 201}, {"offset": -1}]
)
def test_list_vessels_rejects_invalid_arguments(vessels, catalog, bad):
    with pytest.raises(ValueError):
        views.list_vessels(vessels, catalog, **{"region": "north", **bad})


def test_vessel_detail_returns_first_region(spark, vessels):
    vessel_ids_df = frame(
        spark, [("v0001",), ("v0001",), ("unknown",)], "vessel_id string"
    )
    assert collect_tuples(
        views.vessel_detail(vessels, vessel_ids_df), "vessel_id", "region"
    ) == [("v0001", "north")]


@pytest.mark.parametrize(
    "box",
    [
        (0, 0, 1),
        ("a", 0, 1, 1),
        (1, 0, 1, 1),
        (0, 2, 1, 1),
        (179, 0, 181, 1),
        (0, float("nan"), 1, 1),
        (0, 0, 20, 20.1),
    ],
)
def test_hotspots_in_view_rejects_invalid_or_oversized_bbox(spark, catalog, box):
    with pytest.raises(ValueError):
        views.hotspots_in_view(
            frame(spark, [], schemas.HOTSPOTS), catalog, "north", box
        )


def test_hotspots_in_view_filters_by_cell_centre(spark, catalog):
    cells_df = frame(
        spark,
        [("north", "0:0", 1), ("north", "-1:0", 2), ("south", "0:0", 3)],
        schemas.HOTSPOTS,
    )
    assert collect_tuples(
        views.hotspots_in_view(cells_df, catalog, "north", (-0.05, 0, 19.95, 20)),
        "intensity",
    ) == [(1,)]
    assert collect_tuples(
        views.hotspots_in_view(cells_df, catalog, "north"), "intensity"
    ) == [(1,), (2,)]


# Synthetic JSON strings, some malformed, mapped to the expected (decoded list, headline).
REASON_CASES = {
    ' [ "a \\"b\\" \\u2265" , "c" ] ': (['a "b" ≥', "c"], 'a "b" ≥'),
    "[]": ([], None),
    '["", "b"]': (["", "b"], None),
    '["a", null]': (None, "a"),
    '[null, "b"]': (None, None),
    "[1]": (None, None),
    '["a"': (None, None),
    '["a"] and more': (None, None),
    '["\\q"]': (None, None),
    '"a"': (None, None),
    "['a']": (None, None),
}


def test_reasons_are_decoded_strictly_and_headline_falls_back_to_default(
    spark, catalog
):
    log_df = frame(
        spark,
        [logged_alert(i, reasons=text) for i, text in enumerate(REASON_CASES)],
        schemas.ANOMALY_LOG,
    )
    expected_reasons, expected_headlines = zip(*REASON_CASES.values())
    assert (
        tuple(
            collect_mapping(anomalies.decode_reasons(log_df), "id", "reasons").values()
        )
        == expected_reasons
    )
    actual_headlines = collect_mapping(
        views.combined_feed(log_df, catalog), "id", "headline"
    )
    assert list(actual_headlines.values()) == [
        headline or views.DEFAULT_HEADLINE for headline in expected_headlines
    ]


def test_feeds_return_highest_ids_from_configured_regions(spark, catalog):
    regions = ["south"] * 3 + ["north"] * 5 + ["retired"]
    log_df = frame(
        spark,
        [logged_alert(i, region, ts=day(50 - i)) for i, region in enumerate(regions)],
        schemas.ANOMALY_LOG,
    )
    assert collect_tuples(
        views.latest_anomalies(log_df, catalog, "south", limit=2), "place", "id"
    ) == [(1, 2), (2, 1)]
    assert collect_tuples(
        views.combined_feed(log_df, catalog, per_region=2, length=3), "place", "id"
    ) == [(1, 7), (2, 6), (3, 2)]


def make_run_log_df(spark, *runs):
    return frame(
        spark,
        [(region, 1, count, 1.0, False, ts) for region, count, ts in runs],
        schemas.RUN_LOG,
    )
