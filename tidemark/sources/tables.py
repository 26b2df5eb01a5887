"""Readers for the Parquet input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.operators.skew import repartition_small_scan
from tidemark.paths import SharedPath
from tidemark.regions import RegionCatalog

TABLE_SCHEMAS = {
    "sea_regions": schemas.REGIONS,
    "raw_events": schemas.RAW_EVENTS,
    "raw_fishing_effort": schemas.RAW_EFFORT,
    "raw_mpas": schemas.RAW_AREAS,
    "landed_files": schemas.LANDED_FILES,
    "relayed_files": schemas.LANDED_FILES,
    "world_sites": schemas.WORLD_SITES,
    "daily_effort": schemas.DAILY_EFFORT,
    "vessel_registry": schemas.VESSEL_REGISTRY,
    "anomaly_log": schemas.ANOMALY_LOG,
    "bus_messages": schemas.MESSAGES,
    "run_log": schemas.RUN_LOG,
}

# Raise maxFileAge: by default a file stream ignores files over a week older than the newest one it has seen.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(folder)
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``landed_files`` table, which stores a landing folder as one row per file."""
    return repartition_small_scan(read_table(spark, data_dir, "landed_files"), "path")


def read_catalog(spark: SparkSession, data_dir: str) -> RegionCatalog:
    """Load the region catalog from the ``sea_regions`` table."""
    return RegionCatalog(read_table(spark, data_dir, "sea_regions"))


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or below ``path`` is added, removed or rewritten. No file is opened."""
    files_df = spark.read.format("binaryFile").load(
        SharedPath(spark, path).literal(), recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).collect()[0][0]
