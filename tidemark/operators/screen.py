"""A conservative prefilter for proximity to protected areas that needs no per-point geometry.

Areas are rasterised once into a bitmap with 64 pixels per word. Classifying a point then takes one
equi-join and two bit tests. A pixel is set if any part of it might qualify, so there are no false
negatives, and boundaries expand by less than 0.01 degrees.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.geometry import HAS_VALID_COORDINATES, segment
from tidemark.operators.cells import EPSILON, cell_index_sql, explode_polygon_edges
from tidemark.operators.skew import JoinLookup
from tidemark.runtime import checkpoint_dataframe

# In degrees. Each pixel row is sampled along its centre line, so a boundary moves by at most
# height / 2 + hypot(height / 2, width), which is 0.0095.
PIXEL_WIDTH = 1 / 256
PIXEL_HEIGHT = 1 / 128

_WORD_KEY = ["region", "pixel_row", "word"]
_ROW_CENTER_SQL = f"((pixel_row + 0.5D) * {PIXEL_HEIGHT}D)"


class ZoneBitmapFilter:
    """A bitmap of buffered polygons for prefiltering large numbers of points."""

    def __init__(self, buffered_polygons: DataFrame):
        edges = checkpoint_dataframe(
            explode_polygon_edges(
                buffered_polygons.select("region", "polygon_id", "radius", "rings")
            )
        )
        first_pixel = cell_index_sql("west", PIXEL_WIDTH)
        last_pixel = cell_index_sql("east", PIXEL_WIDTH)
        start_mask = "shiftleft(-1L, greatest(first - 64 * word, 0))"
        end_mask = "shiftrightunsigned(-1L, 63 - least(last - 64 * word, 63))"
        mask = f"{start_mask} & {end_mask}"
        words = (
            _interior_spans(edges)
            .unionByName(_buffer_spans(edges, "0", inside=True))
            .unionByName(_buffer_spans(edges, "radius", inside=False))
            .selectExpr("*", f"{first_pixel} AS first", f"{last_pixel} AS last")
            .selectExpr(
                "*",
                "explode(sequence(shiftright(first, 6), shiftright(last, 6))) AS word",
            )
            .groupBy(*_WORD_KEY)
            .agg(
                expr(f"bit_or(if(inside, {mask}, 0)) AS inside_bits"),
                expr(f"bit_or({mask}) AS near_bits"),
            )
        )
        self._words = JoinLookup(words, _WORD_KEY)

    def classify(self, points: DataFrame) -> DataFrame:
        """Add ``proximity_zone``. It is exact, except that points just outside a boundary may get the closer zone."""
        pixel_columns = {
            "pixel_row": expr(
                f"if({HAS_VALID_COORDINATES}, {cell_index_sql('lat', PIXEL_HEIGHT)}, NULL)"
            ),
            "word": expr(f"shiftright({cell_index_sql('lon', PIXEL_WIDTH)}, 6)"),
            "bit": expr(f"{cell_index_sql('lon', PIXEL_WIDTH)} & 63"),
        }
        zone_sql = """
            CASE WHEN getbit(inside_bits, bit) = 1 THEN 'inside'
                 WHEN getbit(near_bits, bit) = 1 THEN 'edge' ELSE 'outside' END AS proximity_zone"""
        return self._words.join(points.withColumns(pixel_columns), "left").selectExpr(
            *points.columns, zone_sql
        )


def _explode_pixel_rows(edges: DataFrame, margin: str) -> DataFrame:
    row_range = f"sequence({cell_index_sql(f'y1 - {margin}', PIXEL_HEIGHT)}, {cell_index_sql(f'y2 + {margin}', PIXEL_HEIGHT)})"
    return edges.selectExpr("*", f"explode({row_range}) AS pixel_row")


def _interior_spans(edges: DataFrame) -> DataFrame:
    """Return the spans of each pixel row that lie inside a polygon, using an even-odd scanline fill."""
    scanline_window = "OVER (PARTITION BY polygon_id, pixel_row, region ORDER BY west)"
    return (
        _explode_pixel_rows(edges, "0")
        .filter(f"y1 <= {_ROW_CENTER_SQL} AND y2 > {_ROW_CENTER_SQL}")
        .selectExpr(
            "*", f"x1 + (x2 - x1) * ({_ROW_CENTER_SQL} - y1) / (y2 - y1) AS west"
        )
        .selectExpr(
            "*",
            f"lead(west) {scanline_window} AS east",
            f"row_number() {scanline_window} AS nth",
        )
        .filter("nth % 2 = 1")
        .selectExpr("region", "pixel_row", "west", "east", "true AS inside")
    )


def _buffer_spans(edges: DataFrame, distance: str, inside: bool) -> DataFrame:
    """Return the span of each pixel row that is within ``distance`` of each edge, anywhere in the row's height.

    The buffer is the area swept by a disc moving along the edge. The span's east and west limits occur
    where the disc's boundary meets the row perpendicular to the edge, or else at an endpoint of the edge.
    """
    radius = f"({distance} + {PIXEL_HEIGHT / 2 + EPSILON}D)"

    def span_bound_sql(sign: str) -> str:
        horizontal_offset = f"{sign} side.ux * side.half"
        raw_offset = f"coalesce(try_divide({_ROW_CENTER_SQL} - side.y {sign} {radius} * side.ux, side.uy), {horizontal_offset})"
        offset = f"least(greatest({raw_offset}, -side.half), side.half)"
        half_chord = f"sqrt(greatest(pow({radius}, 2) - pow(side.y + {offset} * side.uy - {_ROW_CENTER_SQL}, 2), 0))"
        return f"side.x + {offset} * side.ux {sign} {half_chord}"

    return (
        _explode_pixel_rows(edges.withColumn("side", segment()), radius)
        .filter(
            f"{_ROW_CENTER_SQL} >= y1 - {radius} AND {_ROW_CENTER_SQL} <= y2 + {radius}"
        )
        .selectExpr(
            "region",
            "pixel_row",
            f"{span_bound_sql('-')} AS west",
            f"{span_bound_sql('+')} AS east",
            f"{inside} AS inside",
        )
    )
