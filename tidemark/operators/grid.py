"""An exact point-in-polygon and within-distance join, implemented as an equi-join on square grid cells.

Polygons are split into edges, and each cell stores only the edges that can affect the result for a point in it.
Points are joined on their own cell, so they are never paired with distant areas, and a cell that is entirely
inside a polygon or entirely within its radius needs no geometry tests. Interior cells are run-length encoded,
so a polygon's cost is roughly proportional to its perimeter. Dense cells are subdivided to bound the work per
point. The join returns one row per point and also supports streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tidemark.functions.barrier import pushdown_barrier, bind_once
from tidemark.functions.geometry import distance_sql, segment, orientation_sql
from tidemark.functions.sizes import estimate_row_bytes
from tidemark.operators import quadtree
from tidemark.operators.cells import (
    CELL_KEY,
    ENTRY_KEY,
    EPSILON,
    CellSql,
    cell_index_sql,
    explode_polygon_edges,
    with_cell,
)
from tidemark.operators.skew import HotKeyDetector, JoinLookup, repartition_by_keys
from tidemark.own_files import JobScope
from tidemark.runtime import checkpoint_dataframe, kept, unless_set, written
from tidemark.settings import CELLS_PER_DEGREE, EDGES_PER_CELL

# Runs of interior cells are keyed by strip: 2 ** STRIP_BITS consecutive cells in one grid row.
STRIP_KEY = ["strip", "cell_y", "region"]
STRIP_BITS = 8

# Spatial relation of a polygon to a point, closest first: contains it, is within radius of it, or neither.
HOLDS, REACHES, MISSES = 1, 2, 3

# When disabled, Spark collects lists in the existing row order. When enabled, it adds two more sorts.
OBJECT_HASH_AGGREGATE_SETTING = "spark.sql.execution.useObjectHashAggregateExec"

_COVERING_RUNS_SQL = "filter(runs, r -> r.after_x < cell_x AND cell_x < r.next_x)"


class GridIndex:
    """A spatial index for finding the polygons that contain a point or are within their own ``radius`` of it.

    The ``cells`` lookup stores the ``entries`` (see :mod:`tidemark.operators.cells`) of each cell of the given
    ``size``, or of each ``leaf`` of a subdivided cell. The ``strips`` lookup stores the ``runs`` of interior cells.
    Points on a polygon's boundary do not count as contained.
    """

    def __init__(self, cells: JoinLookup, strips: JoinLookup, size: float):
        self.cells = cells
        self.strips = strips
        self.size = size

    def relate(
        self,
        points: DataFrame,
        output_col: str,
        y: str = "lat",
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_col``, an array of ``struct<relation, label>`` for the polygons near ``lon`` and ``y``.

        Only the point's own ``region`` is searched. If given, the representative points in ``sample`` are used to
        detect hot cells; see :meth:`JoinLookup.join`.
        """
        relation = f"CASE WHEN {_contains_point_sql(y)} THEN {HOLDS} WHEN {_within_radius_sql(y)} THEN {REACHES} ELSE {MISSES} END"
        cell_matches = f"transform(entries, e -> named_struct('relation', {relation}, 'label', e.label))"
        run_matches = f"transform({_COVERING_RUNS_SQL}, r -> named_struct('relation', {HOLDS}, 'label', r.label))"
        hot_keys = HotKeyDetector(
            self._placed(points if sample is None else sample, y),
            self.cells,
            self.strips,
        )
        with_entries = self.cells.join(
            self._placed(points, y), "left", hot_keys, _in_leaf(y)
        )
        with_runs = self.strips.join(
            with_entries.withColumn("entries", expr(cell_matches)), "left", hot_keys
        )
        matches = expr(
            f"concat(coalesce(entries, array()), coalesce({run_matches}, array()))"
        )
        return with_runs.select(
            *points.columns, pushdown_barrier(matches).alias(output_col)
        )

    def closest(
        self, points: DataFrame, output_col: str, sample: DataFrame | None = None
    ) -> DataFrame:
        """Add ``output_col``, the minimum of the :meth:`relate` results. Its label is null if no polygon matches.

        Evaluation short-circuits, so few overlapping polygons are tested: they are checked in label order up to
        the first match, and no distances are computed for a point that is inside a polygon.
        """
        cells = self.cells.thinned(_prune_candidate_entries)
        hot_keys = HotKeyDetector(
            self._placed(points if sample is None else sample), cells, self.strips
        )
        with_runs = self.strips.join(self._placed(points), "left", hot_keys)
        with_run_label = with_runs.withColumn(
            "_holder", expr(f"array_min({_COVERING_RUNS_SQL}.label)")
        ).drop("runs")
        containing_label_sql = f"""
            coalesce(aggregate(entries, _holder, (best, e) ->
                if((best IS NULL OR e.label < best) AND (e.odd OR size(e.outline) > 0) AND {_contains_point_sql("lat")},
                   e.label, best)), _holder)"""
        nearby_label = expr(
            f"array_min(transform(entries, e -> if({_within_radius_sql('lat')}, e.label, NULL)))"
        )

        def build_match(relation: int, label: Column) -> Column:
            return struct(lit(relation).alias("relation"), label.alias("label"))

        best_match = coalesce(
            bind_once(
                expr(containing_label_sql),
                lambda label: when(label.isNotNull(), build_match(HOLDS, label)),
            ),
            bind_once(
                nearby_label,
                lambda label: when(label.isNotNull(), build_match(REACHES, label)),
            ),
            build_match(MISSES, lit(None).cast("string")),
        )
        with_entries = cells.join(with_run_label, "left", hot_keys, _in_leaf("lat"))
        return with_entries.select(
            *points.columns, pushdown_barrier(best_match).alias(output_col)
        )

    def _placed(self, points: DataFrame, y: str = "lat") -> DataFrame:
        return with_cell(points, self.size, y).withColumn(
            "strip", shiftright("cell_x", STRIP_BITS)
        )


class PolygonGridIndex(GridIndex):
    """A grid index built from polygons."""

    def __init__(
        self,
        polygons: DataFrame,
        label_col: str = "mpa_id",
        filled: bool = True,
        size: float | None = None,
    ):
        """``polygons`` needs ``rings``, ``radius`` and a ``polygon_id`` unique per ``region`` and ``label_col``.

        If ``filled`` is false, only the boundaries are indexed, so the polygons contain no points.
        """
        self._square = CellSql(size or 1 / CELLS_PER_DEGREE.get(polygons.sparkSession))
        self._filled = filled
        self._most_sides = EDGES_PER_CELL.get(polygons.sparkSession)
        edges = explode_polygon_edges(
            polygons.selectExpr(
                "region", f"{label_col} AS label", "polygon_id", "radius", "rings"
            )
        )
        edges_by_row = self._sides_by_row(edges)
        entries = self._entries(self._weighed(self._sides_by_cell(edges_by_row)))
        with unless_set(polygons.sparkSession, OBJECT_HASH_AGGREGATE_SETTING, "false"):
            index_rows = checkpoint_dataframe(self._cells_and_strips(entries))

        null_leaf = (
            "CAST(NULL AS struct<west: double, south: double, size: double>) AS leaf"
        )
        cells = index_rows.filter("size(entries) > 0").selectExpr(
            *CELL_KEY, null_leaf, "entries"
        )
        strips = index_rows.filter("strip IS NOT NULL").select(*STRIP_KEY, "runs")
        cell_bytes, strip_bytes, dense_cell_count = index_rows.agg(
            F.sum(when(isnull("strip"), estimate_row_bytes(cells.drop("leaf").schema))),
            F.sum(when(isnotnull("strip"), estimate_row_bytes(strips.schema))),
            count_if(F.size("dense") > 0),
        ).collect()[0]
        if dense_cell_count:
            leaves = self._leaves(index_rows, edges_by_row)
            cells = cells.union(leaves)
            cell_bytes = cell_bytes + JoinLookup(leaves, CELL_KEY, stored=True).size
        cell_lookup = JoinLookup(cells, CELL_KEY, stored=True, size=cell_bytes or 0)
        super().__init__(
            cell_lookup,
            JoinLookup(strips, STRIP_KEY, stored=True, size=strip_bytes or 0),
            self._square.size,
        )

    def _sides_by_row(self, edges: DataFrame) -> DataFrame:
        """Explode each edge over the grid rows that may be within its radius."""
        first, last = (
            cell_index_sql(f"{bound} (radius + {EPSILON}D)", self._square.size)
            for bound in ("y1 -", "y2 +")
        )
        return edges.selectExpr("*", f"explode(sequence({first}, {last})) AS cell_y")

    def _sides_by_cell(self, edges_by_row: DataFrame) -> DataFrame:
        """Explode each edge over the cells that it intersects or that may be within its radius.

        ``gap`` is the distance from the edge to the cell centre. Edges are clipped to each grid row first, so the
        cost of a long diagonal scales with its length rather than its bounding box. Later steps work within a
        grid row, so this is the only shuffle.
        """
        cell_sql = self._square
        padded_radius = f"(radius + {EPSILON}D)"
        in_row, (first_col, last_col) = (
            f"{self._filled} AND {cell_sql.meets_row}",
            cell_sql.columns_within(),
        )
        return (
            repartition_by_keys(edges_by_row, "cell_y", "region")
            .withColumn("side", segment())
            .selectExpr(
                "*",
                f"if({in_row}, {first_col}, NULL) AS first_x",
                f"{last_col} AS last_x",
            )
            .selectExpr(
                "*",
                f"explode(sequence({', '.join(cell_sql.columns_within(padded_radius))})) AS cell_x",
            )
            .selectExpr(
                "*",
                "(cell_x >= first_x AND cell_x <= last_x) IS TRUE AS touches",
                f"{cell_sql.gap} AS gap",
            )
            .filter(f"touches OR gap - {cell_sql.to_corner} <= radius")
        )

    def _weighed(self, edges_by_cell: DataFrame) -> DataFrame:
        """Flag cells that are entirely within the polygon's radius (``in_reach``) or have too many edges (``is_dense``).

        An ``in_reach`` cell keeps only the edges that intersect it and the nearest edge, which makes the rest redundant.
        """
        min_distance = f"min(gap) OVER (PARTITION BY {', '.join(ENTRY_KEY)})"
        edge_count = f"sum(int(touches) + int(NOT in_reach)) OVER (PARTITION BY {', '.join(CELL_KEY)})"
        return (
            edges_by_cell.selectExpr("*", f"{min_distance} AS least_gap")
            .selectExpr(
                "*", f"least_gap + {self._square.to_corner} < radius AS in_reach"
            )
            .filter("touches OR in_reach IS NOT TRUE OR gap = least_gap")
            .selectExpr("*", f"{edge_count} > {self._most_sides} AS is_dense")
        )

    def _entries(self, edges_by_cell: DataFrame) -> DataFrame:
        """Return one row per polygon and cell on or near its boundary. Edge lists are empty for dense cells."""
        east_to_west_window = (
            "OVER (PARTITION BY polygon_id, cell_y, region, label ORDER BY cell_x DESC)"
        )
        return (
            edges_by_cell.groupBy(ENTRY_KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("radius", "in_reach", "is_dense")
                ),
                expr(
                    "collect_list(if(touches AND NOT is_dense, struct(x1, y1, x2, y2), NULL)) AS outline"
                ),
                expr(
                    f"count_if(cell_x = first_x AND {self._square.crosses_south}) AS crossings"
                ),
                collect_list(
                    when(expr("(in_reach OR is_dense) IS NOT TRUE"), segment())
                ).alias("fringe"),
            )
            .selectExpr(
                "*",
                f"(sum(crossings) {east_to_west_window} - crossings) % 2 = 1 AS odd",
                f"lag(cell_x) {east_to_west_window} AS next_x",
            )
        )

    def _cells_and_strips(self, entries: DataFrame) -> DataFrame:
        """Aggregate to one row per cell (``entries`` or ``dense`` polygons) and per ``strip`` (interior ``runs``)."""
        strip_range = f"sequence(shiftright(cell_x + 1, {STRIP_BITS}), shiftright(next_x - 1, {STRIP_BITS}))"
        strip_ids = f"concat(array(int(NULL)), if(odd AND next_x > cell_x + 1, {strip_range}, array()))"
        state = "struct(polygon_id, label, radius, odd, in_reach)"
        return (
            entries.selectExpr("*", f"explode({strip_ids}) AS strip")
            .groupBy(
                expr("if(strip IS NULL, cell_x, NULL) AS own_x"),
                "cell_y",
                "region",
                "strip",
            )
            .agg(
                expr(
                    f"collect_list(if(strip IS NULL AND NOT is_dense, {self._square.entry()}, NULL)) AS entries"
                ),
                expr(
                    f"collect_list(if(strip IS NULL AND is_dense, {state}, NULL)) AS dense"
                ),
                expr(
                    "collect_list(if(strip IS NULL, NULL, struct(label, cell_x AS after_x, next_x))) AS runs"
                ),
            )
            .withColumnRenamed("own_x", "cell_x")
        )

    def _leaves(self, index_rows: DataFrame, edges_by_row: DataFrame) -> DataFrame:
        """Build the quadtree leaves of the dense cells. Only grid rows that contain a dense cell are recomputed."""
        with JobScope():
            polygons = written(index_rows.selectExpr(*CELL_KEY, "inline(dense)"))
            dense_rows = JoinLookup(
                polygons.select("cell_y", "region").distinct(), ["cell_y", "region"]
            )
            edges_by_cell = self._weighed(
                self._sides_by_cell(dense_rows.join(edges_by_row, "left_semi"))
            )
            edges = edges_by_cell.withColumn("reaches", ~col("in_reach")).filter(
                "is_dense AND (touches OR reaches)"
            )
            nodes = polygons.unionByName(edges.drop("in_reach"), True)
            root_nodes = nodes.select(quadtree.NODE_COLUMNS).fillna(False)
            return kept(
                written(
                    quadtree.build_leaves(
                        root_nodes, self._square.size, self._most_sides
                    )
                )
            )


def _contains_point_sql(y: str) -> str:
    """Return a SQL predicate that tests whether the polygon of entry ``e`` contains the point."""
    orientation = orientation_sql("s.x1", "s.y1", "s.x2", "s.y2", "lon", y)
    # A point on an edge matches no CASE branch, so the result becomes null and stays null, meaning not contained.
    return f"""
        aggregate(e.outline, aggregate(e.flips, e.odd, (odd, flip) -> odd != (flip <= {y})), (odd, s) ->
            CASE WHEN {y} < s.y1 OR {y} > s.y2 THEN odd
                 WHEN lon > greatest(s.x1, s.x2) THEN odd
                 WHEN lon < least(s.x1, s.x2) OR {orientation} > 0 THEN odd != ({y} < s.y2)
                 WHEN {orientation} < 0 THEN odd END)"""


def _within_radius_sql(y: str) -> str:
    """Return a SQL predicate that tests whether the polygon of entry ``e`` is within its radius of the point."""
    return f"""
        (e.in_reach OR exists(e.fringe, s ->
            hypot(lon - s.x, {y} - s.y) - s.half <= e.radius AND {distance_sql("lon", y, "s")} <= e.radius))"""


def _in_leaf(y: str) -> Column:
    return expr(f"""
        leaf IS NULL OR lon >= leaf.west AND lon < leaf.west + leaf.size
                        AND {y} >= leaf.south AND {y} < leaf.south + leaf.size""")


def _prune_candidate_entries(cells: DataFrame) -> DataFrame:
    """Keep only the entries that can be the closest match for a point in their cell, sorted by label.

    A polygon that contains the whole cell rules out all higher labels. One whose radius covers the whole cell
    rules out higher labels unless their polygon may contain the point.
    """
    min_covering_labels = expr("""struct(
        array_min(filter(entries, e -> e.odd AND size(e.outline) = 0).label) AS holder,
        array_min(filter(entries, e -> e.in_reach).label) AS reacher)""")

    def filter_candidates(cutoffs: Column) -> Column:
        def is_dominated(entry: Column) -> Column:
            is_outside = ~entry.odd & (F.size(entry.outline) == 0)
            return (
                (entry.label > cutoffs.holder)
                | is_outside & (entry.label > cutoffs.reacher)
            ).eqNullSafe(True)

        return sort_array(F.filter("entries", lambda entry: ~is_dominated(entry)))

    return cells.withColumn(
        "entries", bind_once(min_covering_labels, filter_candidates)
    )


def labels_sql(relations_col: str, max_relation: int) -> str:
    """Return SQL for the distinct labels in a :meth:`GridIndex.relate` result with a relation up to ``max_relation``."""
    return f"coalesce(array_distinct(filter({relations_col}, found -> found.relation <= {max_relation}).label), array())"
