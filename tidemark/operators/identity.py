"""Point-in-time lookups and checks against the vessel identity registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    desc_nulls_first,
    desc_nulls_last,
    expr,
)

from tidemark.functions.text import normalize_code
from tidemark.operators.features import VESSEL_KEY
from tidemark.operators.skew import JoinLookup, RangePartitionedWindow, top_n_per_group
from tidemark.runtime import checkpoint_dataframe

IDENTITY_COLUMNS = ("ship_name", "flag", "transponder")

# Sentinel for "any flag" on a timeline. Real flags are never empty, so it cannot collide with one.
_ANY_FLAG = "''"


def _valid_at_sql(ts_col: str) -> str:
    return f"(valid_from IS NULL OR valid_from <= {ts_col}) AND (valid_to IS NULL OR valid_to > {ts_col})"


def lookup_identities(registry: DataFrame, vessels: DataFrame) -> DataFrame:
    """Return all registry rows whose ``vessel_id`` appears in ``vessels``."""
    vessel_ids = vessels.select("vessel_id").distinct()
    return JoinLookup(vessel_ids, ["vessel_id"]).join(registry, "left_semi")


def enrich_alerts_with_identity(alerts: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the vessel's identity as of each alert. If several are valid, use the one with the latest ``valid_from``."""
    alert_lookup = JoinLookup(
        alerts.select(*VESSEL_KEY, "ts", "reasons"), ["vessel_id"]
    )
    valid_identities = alert_lookup.join(registry).filter(
        f"ts IS NOT NULL AND {_valid_at_sql('ts')}"
    )
    order = [desc_nulls_last("valid_from"), *map(asc_nulls_last, IDENTITY_COLUMNS)]
    latest = top_n_per_group(valid_identities, VESSEL_KEY, order, 1).select(
        *VESSEL_KEY, "place", *IDENTITY_COLUMNS
    )
    return alert_lookup.table.join(latest, VESSEL_KEY, "left").selectExpr(
        *VESSEL_KEY,
        "ts",
        "reasons",
        "place IS NOT NULL AS identified",
        *IDENTITY_COLUMNS,
    )


def count_identity_mismatches(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each vessel's events whose flag does not match the registry at event time.

    Such an event is unregistered if the registry had no flag for the vessel at that time, and mismatched otherwise.
    Most events fall in the latest validity period for their vessel and flag, so a single lookup resolves them. Only
    the rest are checked against all periods. Events are never joined to a vessel's full identity history, so for
    an id with many events and many identities the cost is their sum rather than their product.
    """
    periods = registry.select(
        "vessel_id", normalize_code("flag").alias("flag"), "valid_from", "valid_to"
    )
    periods = periods.filter("flag IS NOT NULL").distinct()
    checked = checkpoint_dataframe(
        events.select(
            *VESSEL_KEY, "start_ts", normalize_code("vessel_flag").alias("flag")
        ).dropna()
    )

    flag_key = ["vessel_id", "flag"]
    latest_period = JoinLookup(
        top_n_per_group(
            periods, flag_key, [desc_nulls_first("valid_to"), "valid_from"], 1
        ),
        flag_key,
    )
    unmatched = latest_period.join(checked, "left").filter(
        f"place IS NULL OR NOT ({_valid_at_sql('start_ts')})"
    )
    unregistered_sql = f"sum(if(flag = {_ANY_FLAG}, events, 0))"
    failure_counts = (
        _find_uncovered_events(
            unmatched.groupBy(*checked.columns).agg(expr("count(*) AS events")), periods
        )
        .groupBy(*VESSEL_KEY)
        .agg(
            expr(f"{unregistered_sql} AS unregistered_events"),
            expr(
                f"sum(if(flag = {_ANY_FLAG}, 0, events)) - {unregistered_sql} AS mismatched_events"
            ),
        )
    )
    return (
        checked.groupBy(*VESSEL_KEY)
        .agg(expr("count(*) AS checked_events"))
        .join(failure_counts, VESSEL_KEY)
    )


def _find_uncovered_events(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Return events outside every period for their flag and, under ``_ANY_FLAG``, those outside every period.

    With events and periods sorted by time, an event is covered if the running maximum of ``valid_to`` is after it.
    """
    timeline_rows = (
        events.selectExpr("*", "start_ts AS moment", "true AS is_event")
        .unionByName(
            periods.selectExpr("*", "valid_from AS moment", "false AS is_event"),
            allowMissingColumns=True,
        )
        .withColumn("flag", expr(f"explode(array(flag, {_ANY_FLAG}))"))
    )
    window = RangePartitionedWindow(
        timeline_rows,
        ["vessel_id", "flag"],
        [asc_nulls_first("moment"), "is_event", "valid_to"],
    )
    window.add_running(
        "cover",
        "max",
        "if(is_event, NULL, struct(valid_to IS NULL AS open_ended, valid_to))",
    )
    return window.rows.filter(
        "is_event AND (cover.open_ended OR cover.valid_to > moment) IS NOT TRUE"
    )
