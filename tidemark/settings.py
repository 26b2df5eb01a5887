"""Session settings for performance tuning. They affect execution only, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum in-memory size of a broadcast lookup table, in bytes.
BROADCAST_BYTES = Setting("spark.tidemark.broadcastBytes", 48 * 2**20)

# Rows per task for a single join key when the lookup table is too large to broadcast.
HOT_KEY_ROWS = Setting("spark.tidemark.hotKeyRows", 2_000_000)

# Resolution of the spatial join grid, a power of two. A higher resolution makes the lookup table larger but
# leaves less geometry to test per event.
CELLS_PER_DEGREE = Setting("spark.tidemark.cellsPerDegree", 16)

# Grid cells with more polygon edges than this are subdivided.
EDGES_PER_CELL = Setting("spark.tidemark.sidesPerCell", 1024)

# Config key for a shared folder where the built-in queries cache the grid index. If unset, each builds its own.
INDEX_FOLDER = "spark.tidemark.indexFolder"
