"""Analyse the graph of at-sea vessel encounters to find potential transshipment chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.operators.graph import (
    symmetrize_edges,
    connected_components,
    deduplicate_edges,
    compute_hop_distances,
)
from tidemark.operators.skew import JoinLookup
from tidemark.runtime import checkpoint_dataframe


def build_encounter_edges(events_df: DataFrame) -> DataFrame:
    """Return one edge per distinct pair of vessels with an encounter, in any region and at any time."""
    edges_df = events_df.filter("event_type = 'encounter'").selectExpr(
        "vessel_id AS node", "met_vessel_id AS other"
    )
    return deduplicate_edges(edges_df)


def encounter_groups(events_df: DataFrame) -> DataFrame:
    """Assign each vessel in the encounter graph to its connected component, identified by the smallest vessel id."""
    edges_df = checkpoint_dataframe(build_encounter_edges(events_df))
    degrees_df = (
        symmetrize_edges(edges_df).groupBy("node").agg(expr("count(*) AS vessels_met"))
    )
    members_df = checkpoint_dataframe(
        connected_components(edges_df).join(degrees_df, "node")
    )
    groups_df = members_df.groupBy("component").agg(
        expr("min(node) AS group_id"), expr("count(*) AS group_size")
    )
    return (
        JoinLookup(groups_df, ["component"])
        .join(members_df)
        .selectExpr("node AS vessel_id", "group_id", "group_size", "vessels_met")
    )


def encounter_hops(events_df: DataFrame, suspects_df: DataFrame) -> DataFrame:
    """Compute each vessel's hop distance in the encounter graph to the nearest ``vessel_id`` in ``suspects_df``."""
    hops_df = compute_hop_distances(
        build_encounter_edges(events_df), suspects_df.selectExpr("vessel_id AS node")
    )
    return hops_df.selectExpr("node AS vessel_id", "hops", "source AS source_vessel_id")
