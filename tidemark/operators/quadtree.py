"""Quadtree subdivision of grid cells that have too many polygon edges.

A dense cell is never collected into one row. It has one row per relevant edge, plus one edgeless row per polygon that
holds the cell's ``odd`` and ``in_reach`` state. Each iteration distributes these rows to the child cells, which derive
their state from their parent's alone. Children within the edge limit become *leaves*, and the rest are subdivided in
the next iteration, so the depth of the tree adapts to the local edge density.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, min_by, when

from tidemark.functions.barrier import pushdown_barrier
from tidemark.functions.geometry import distance_sql, segment
from tidemark.operators.cells import CELL_KEY, ENTRY_KEY, EPSILON, CellSql
from tidemark.operators.skew import JoinLookup, repartition_by_keys
from tidemark.runtime import delete_checkpoints, written

ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
CORNERS = [(x, y) for x in ("west", "east") for y in ("south", "north")]

# Columns passed between iterations. ``touches`` marks edges in the cell's ``outline``, ``reaches`` those in its ``fringe``.
NODE_COLUMNS = [
    *ENTRY_KEY,
    "radius",
    "odd",
    "in_reach",
    *ENDPOINT_COLUMNS,
    "touches",
    "reaches",
]

# Tree levels descended per iteration. Descending several at once reduces the number of shuffles.
LEVELS_PER_STEP = 2

# About ten centimetres. Cells are never split below this size, however many edges pass through them.
MIN_LEAF_SIZE = 2**-20


def build_leaves(dense_nodes: DataFrame, cell_size: float, max_edges: int) -> DataFrame:
    """Subdivide dense cells, given as ``NODE_COLUMNS``, into rows of the cell key, a ``leaf`` and its ``entries``.

    A leaf is a square, ``struct<west, south, size>``. A cell's leaves do not overlap, and they omit the parts of the
    cell that are outside every polygon and its buffer.
    """
    leaf_dfs = []
    depth = 0
    nodes = written(dense_nodes)
    dense_nodes = nodes
    while True:
        depth += LEVELS_PER_STEP
        square = CellSql(cell_size / 2**depth)
        parents = nodes
        nodes = written(
            _resolve_child_nodes(_distribute_to_children(dense_nodes, square), square)
        )
        delete_checkpoints(parents)
        edge_counts = nodes.groupBy(CELL_KEY).agg(
            expr("sum(int(touches) + int(reaches)) AS sides")
        )
        can_split = square.size / 2**LEVELS_PER_STEP >= MIN_LEAF_SIZE
        cells_to_split = JoinLookup(
            edge_counts.filter(f"{can_split} AND sides > {max_edges}").drop("sides"),
            CELL_KEY,
        )
        leaf_dfs.append(
            written(
                _collect_leaf_entries(
                    cells_to_split.join(nodes, "left_anti"), square, depth
                )
            )
        )
        if cells_to_split.is_empty:
            return reduce(DataFrame.union, leaf_dfs)
        dense_nodes = cells_to_split.join(nodes, "left_semi")


def _distribute_to_children(parents: DataFrame, square: CellSql) -> DataFrame:
    """Explode each row to the child cells it affects, and flag whether it ``toggles`` the child's parity.

    A child inherits its parent's parity, toggled by the parent's parity flips up to the child's southern boundary and
    by each edge of the parent's outline that crosses that boundary east of the child.
    """
    fanout = 2**LEVELS_PER_STEP
    parent, (first_x, last_x) = CellSql(square.size * fanout), square.columns_within()
    flips = (
        f"(x{end} >= parent_east AND y{end} > parent_south AND y{end} <= {square.south})"
        for end in "12"
    )
    toggles_sql = reduce(
        "({} != {})".format, flips, f"({square.crosses_south} AND first_x > cell_x)"
    )
    return (
        repartition_by_keys(parents, *CELL_KEY, "x1", "y1")
        .selectExpr(
            "*", f"{parent.east} AS parent_east", f"{parent.south} AS parent_south"
        )
        .withColumn("side", segment())
        .withColumn(
            "cell_y",
            expr(
                f"explode(sequence(cell_y * {fanout}, cell_y * {fanout} + {fanout - 1}))"
            ),
        )
        .selectExpr("*", f"{first_x} AS first_x", f"{last_x} AS last_x")
        .withColumn(
            "cell_x",
            expr(
                f"explode(sequence(cell_x * {fanout}, cell_x * {fanout} + {fanout - 1}))"
            ),
        )
        .selectExpr(
            "*",
            f"if(touches, {toggles_sql}, odd) AS toggles",
            f"if(reaches, {square.gap}, NULL) AS gap",
        )
        .withColumn(
            "touches",
            expr(
                f"touches AND {square.meets_row} AND first_x <= cell_x AND cell_x <= last_x"
            ),
        )
        .withColumn("reaches", expr(f"reaches AND gap - {square.to_corner} <= radius"))
        .filter("x1 IS NULL OR toggles OR touches OR reaches")
        .select(*NODE_COLUMNS, "toggles", "side", "gap")
    )


def _resolve_child_nodes(child_rows: DataFrame, square: CellSql) -> DataFrame:
    """Compute the child cells' ``NODE_COLUMNS``, dropping edges that cannot affect any point in the cell.

    Most input rows are dropped here, so they are computed twice rather than shuffled or persisted.
    """
    states = child_rows.groupBy(ENTRY_KEY).agg(
        expr("count_if(toggles) % 2 = 1 AS is_odd"),
        expr(
            f"max(in_reach OR reaches AND gap + {square.to_corner} < radius) AS is_reached"
        ),
        expr("max(touches) AS is_touched"),
        expr("max(reaches) AS is_near"),
        *(min_by(name, "gap").alias(name) for name in ENDPOINT_COLUMNS),
    )
    states = (
        states.filter("is_odd OR is_reached OR is_touched OR is_near")
        .withColumn("nearest", segment())
        .drop(*ENDPOINT_COLUMNS)
    )
    corner_distances = (
        distance_sql(getattr(square, x), getattr(square, y), "nearest") + f" AS {y}_{x}"
        for x, y in CORNERS
    )
    return (
        JoinLookup(
            states.selectExpr("* EXCEPT (nearest)", *corner_distances), ENTRY_KEY
        )
        .join(child_rows)
        .withColumn(
            "reaches", expr("reaches AND NOT is_reached AND (is_touched OR NOT is_odd)")
        )
        .transform(_prune_dominated_edges, square)
        .withColumns(
            {
                "odd": expr("x1 IS NULL AND is_odd"),
                "in_reach": expr("x1 IS NULL AND is_reached"),
            }
        )
        .filter("x1 IS NULL OR touches OR reaches")
        .select(NODE_COLUMNS)
    )


def _prune_dominated_edges(rows: DataFrame, square: CellSql) -> DataFrame:
    """Clear ``reaches`` on an edge if every point in the cell is closer to the edge nearest the cell's centre.

    The distance to an edge is convex, so it never falls below its tangent plane at the cell's centre. If the distance
    to the nearest edge is below that plane at all four corners, it is below it throughout the cell.
    """
    x, y = square.centre
    offsets = {
        "west": "- rise_x",
        "east": "+ rise_x",
        "south": "- rise_y",
        "north": "+ rise_y",
    }
    corner_checks = (
        f"{row}_{column} + {EPSILON}D <= gap {offsets[column]} {offsets[row]}"
        for column, row in CORNERS
    )
    is_dominated = " AND ".join(corner_checks)
    return (
        rows.withColumn(
            "along", expr(f"({x} - side.x) * side.ux + ({y} - side.y) * side.uy")
        )
        .withColumn(
            "across", expr(f"({x} - side.x) * side.uy - ({y} - side.y) * side.ux")
        )
        .withColumn(
            "beyond", expr("signum(along) * greatest(abs(along) - side.half, 0D)")
        )
        .withColumn(
            "rise_x",
            expr(
                f"try_divide(beyond * side.ux + across * side.uy, gap) * {square.size / 2}D"
            ),
        )
        .withColumn(
            "rise_y",
            expr(
                f"try_divide(beyond * side.uy - across * side.ux, gap) * {square.size / 2}D"
            ),
        )
        .withColumn(
            "reaches",
            pushdown_barrier(expr(f"reaches AND ({is_dominated}) IS NOT TRUE")),
        )
    )


def _collect_leaf_entries(nodes: DataFrame, square: CellSql, depth: int) -> DataFrame:
    entries = (
        nodes.repartition(*CELL_KEY)
        .groupBy(*ENTRY_KEY, "radius")
        .agg(
            expr("max(odd) AS odd"),
            expr("max(in_reach) AS in_reach"),
            expr("collect_list(if(touches, struct(x1, y1, x2, y2), NULL)) AS outline"),
            collect_list(when(col("reaches"), segment())).alias("fringe"),
        )
    )
    return (
        entries.groupBy(CELL_KEY)
        .agg(expr(f"collect_list({square.entry()}) AS entries"))
        .selectExpr(
            f"shiftright(cell_x, {depth}) AS cell_x",
            f"shiftright(cell_y, {depth}) AS cell_y",
            "region",
            f"struct({square.west} AS west, {square.south} AS south, {square.size}D AS size) AS leaf",
            "entries",
        )
    )
