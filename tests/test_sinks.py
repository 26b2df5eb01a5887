import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import isnull

from tests.builders import frame
from tests.compare import collect_mapping, collect_tuples
from tidemark.operators.anomalies import ALERT_COLUMNS, decode_messages, decode_reasons
from tidemark.operators.skew import JoinLookup
from tidemark.paths import SharedPath
from tidemark.sinks.logs import PAGE_ROWS, BatchLog, UpsertTable
from tidemark.sinks.region_table import RegionTable

ROWS_SCHEMA = "region string, n int"


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, tmp_path / "a table")


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "'north' AS region", "if(id = 3, raise_error('stopped'), int(id)) AS n"
    )


def test_region_table_overwrites_or_clears_only_target_regions(spark, folder):
    table = RegionTable(folder, ROWS_SCHEMA)
    assert not table.exists() and table.read().columns == ["region", "n"]
    table.replace(frame(spark, [("north", 1), ("south", 2), ("west", 3)], ROWS_SCHEMA))
    snapshot_df = table.read()
    south_folders = table.current_folders(["south"])

    for _ in range(2):
        table.replace(
            frame(spark, [(4, "north"), (5, "south")], "n bigint, region string"),
            ["north", "west"],
        )
    assert collect_tuples(table.read()) == [("north", 4), ("south", 2)]
    assert table.read().dtypes == table.read(["west"]).dtypes == snapshot_df.dtypes
    assert table.current_folders(["south"]) == south_folders
    assert collect_tuples(snapshot_df) == [("north", 1), ("south", 2), ("west", 3)]
    assert len(table.superseded()) == 3 and not set(table.superseded()) & set(
        table.current_folders()
    )

    regions, rejected_df = table.sift(
        frame(
            spark,
            [("east", 6, True), ("north", 7, False)],
            f"{ROWS_SCHEMA}, good boolean",
        ),
        "good",
    )
    assert (regions, collect_tuples(rejected_df, "region", "n")) == (
        ["east"],
        [("north", 7)],
    )
    assert collect_tuples(table.read(["east", "south"])) == [("east", 6), ("south", 2)]
    table.replace(frame(spark, [], ROWS_SCHEMA))
    assert table.read().isEmpty()


def test_region_table_supports_arbitrary_region_names(spark, folder):
    rows = sorted(
        (name, i)
        for i, name in enumerate(
            ["", "007", "a/b=c", "50% é+x", "North", "north", "[x]{y}*"]
        )
    )
    table = RegionTable(folder, ROWS_SCHEMA, compact=True)
    table.replace(frame(spark, rows, ROWS_SCHEMA))
    assert collect_tuples(table.read([name for name, _ in rows])) == rows


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = RegionTable(folder, ROWS_SCHEMA)
    table.replace(
        frame(spark, [("north", 1)], ROWS_SCHEMA), ["north"], {"north": "old"}
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(make_failing_df(spark), ["north"], {"north": "new"})
    assert collect_tuples(table.read()) == [("north", 1)]
    assert (
        table.outdated({"north": "new"}) == ["north"]
        and table.outdated({"north": "old"}) == []
    )


def test_batch_append_is_atomic_and_idempotent(spark, folder):
    log = BatchLog(folder, ROWS_SCHEMA)
    assert log.read().isEmpty()
    with pytest.raises(SparkRuntimeException, match="stopped"):
        log.append(make_failing_df(spark), "007")
    assert log.read().isEmpty()
    log.append(frame(spark, [("north", 1)], ROWS_SCHEMA), "007")
    log.append(frame(spark, [("north", 2)], ROWS_SCHEMA), "007")
    assert collect_tuples(log.read()) == [("north", 1, "007")]
    with pytest.raises(ValueError):
        log.append(frame(spark, [], ROWS_SCHEMA), "../elsewhere")


def test_upserts_and_deletes_survive_compaction_and_replays(spark, folder):
    table, state, expected_states = (
        UpsertTable(folder, ROWS_SCHEMA, ["region"], merge_every=2),
        {},
        [],
    )
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2, "c": 2}, {"b": None, "d": 3}, {"c": None, "b": 4}]
    ):
        changes_df = frame(spark, list(changes.items()), ROWS_SCHEMA).withColumn(
            "deleted", isnull("n")
        )
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
        state = {key: value for key, value in {**state, **changes}.items() if value}
        expected_states.append(state)
    assert [
        collect_mapping(table.read(before=batch_id + 1), "region", "n")
        for batch_id in range(4)
    ] == expected_states
    key_lookup = JoinLookup(frame(spark, [("a",), ("c",)], "region string"), ["region"])
    assert collect_tuples(table.read(matching=key_lookup)) == [("a", 2)]


def test_key_lookup_scans_bounded_rows_regardless_of_table_size(
    spark, folder, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    key_lookup = JoinLookup(frame(spark, [("7",)], "region string"), ["region"])
    for size in (20_000, 200_000):
        table = UpsertTable(folder / str(size), ROWS_SCHEMA, ["region"])
        table.upsert(
            spark.range(size, numPartitions=2).selectExpr("id AS region", "id AS n"), 0
        )
        matched_df = table.read(matching=key_lookup)
        assert matched_df.collect() == [("7", 7)]
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 2 * PAGE_ROWS
