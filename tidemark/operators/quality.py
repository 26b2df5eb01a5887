"""Data quality checks that report failures instead of raising exceptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

EVENT_CONTENT_COLUMNS = ("event_type", "start_ts", "end_ts", "lat", "lon", "vessel_id")
AREA_CONTENT_COLUMNS = ("mpa_name", "iucn_category", "geom")


def check_table(
    df: DataFrame, table_name: str, not_null: Sequence[str], unique: str | None = None
) -> DataFrame:
    """Run all of a table's checks in one scan and return one row per check.

    A 'not_null' check counts one failure per null. The 'unique' check counts one failure per value
    that is duplicated within a region.
    """
    null_counts = [
        expr(f"count_if({name} IS NULL) AS null_{name}") for name in not_null
    ]
    failure_exprs = {
        (name, "not_null"): f"coalesce(sum(null_{name}), 0)" for name in not_null
    }
    if unique:
        failure_exprs[unique, "unique"] = (
            f"count_if(copies > 1 AND {unique} IS NOT NULL)"
        )
    result_structs = ", ".join(
        f"struct('{name}' AS column_name, '{check}' AS check_name, {count_sql} AS failures)"
        for (name, check), count_sql in failure_exprs.items()
    )
    return (
        df.groupBy(*(["region", unique] if unique else []))
        .agg(expr("count(*) AS copies"), *null_counts)
        .selectExpr(
            "coalesce(sum(copies), 0) AS rows_checked",
            f"array({result_structs}) AS results",
        )
        .select(lit(table_name).alias("table_name"), "rows_checked", inline("results"))
        .selectExpr(
            "table_name",
            "column_name",
            "check_name",
            "rows_checked",
            "failures",
            "failures = 0 AS passed",
        )
    )


def run_data_checks(
    events: DataFrame, effort: DataFrame, areas: DataFrame, mart: DataFrame
) -> DataFrame:
    """Run the nine standard checks on the three staged tables and the vessel mart."""
    return (
        check_table(
            events,
            "stage_events",
            ["event_id", "event_type", "lat", "lon"],
            unique="event_id",
        )
        .unionByName(check_table(effort, "stage_effort", ["vessel_id"]))
        .unionByName(check_table(areas, "stage_areas", ["mpa_id"], unique="mpa_id"))
        .unionByName(check_table(mart, "build_vessel_mart", ["vessel_id"]))
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in a report passed."""
    return report.filter("NOT passed").isEmpty()


def find_duplicate_keys(
    df: DataFrame, table_name: str, key: str, content_columns: Sequence[str]
) -> DataFrame:
    """Return the ``key`` values duplicated within a region, with counts of ``copies`` and distinct ``versions``."""
    return (
        df.groupBy("region", key, *content_columns)
        .agg(expr("count(*) AS repeats"))
        .groupBy("region", key)
        .agg(expr("sum(repeats) AS copies"), expr("count(*) AS versions"))
        .filter("copies > 1")
        .select(
            lit(table_name).alias("table_name"),
            "region",
            col(key).alias("key_value"),
            "copies",
            "versions",
        )
    )


def duplicate_key_report(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the event and area ids that fail the 'unique' checks."""
    return find_duplicate_keys(
        events, "stage_events", "event_id", EVENT_CONTENT_COLUMNS
    ).unionByName(
        find_duplicate_keys(areas, "stage_areas", "mpa_id", AREA_CONTENT_COLUMNS)
    )
