"""Persisted lookup tables that can be joined to large inputs and streams without shuffling the lookup side."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.functions.sizes import estimate_row_bytes
from tidemark.operators.skew import BucketedLookup, JoinLookup, get_partition_count
from tidemark.paths import SharedPath
from tidemark.settings import BROADCAST_BYTES
from tidemark.sinks.frames import conform_to_schema
from tidemark.sinks.region_table import RegionTable


class PartitionMetadata(NamedTuple):
    """Metadata stored for each region: source fingerprint, estimated in-memory size and bucket count."""

    source: str
    size: int
    buckets: int


class StoredLookup(RegionTable):
    """A lookup table keyed by ``join_keys``, which must include ``region``.

    Its size is recorded at write time, so opening it triggers no Spark job. While it is small enough to broadcast, each
    region is a single file. A larger table is bucketed, with one bucket per shuffle partition, and is read through an
    external table in the session catalog so that the planner knows it can skip the shuffle.
    """

    def __init__(self, folder: SharedPath, schema: str, join_keys: Sequence[str]):
        super().__init__(folder, schema)
        self._keys = list(join_keys)
        # A partition column cannot also be a bucket column, so bucket on a copy of it.
        self._bucket_keys = [
            "region_key" if key == "region" else key for key in join_keys
        ]

    def parts(self) -> dict[str, PartitionMetadata]:
        """Return the metadata of each stored region."""
        return {
            region: PartitionMetadata(*json.loads(pointer["stamp"]))
            for region, pointer in self._pointers().items()
        }

    def store(self, df: DataFrame, fingerprints: Mapping[str, str]) -> None:
        """Overwrite the regions in ``fingerprints`` with their rows in ``df``, which is evaluated twice.

        Other regions keep their files, but are rewritten into buckets when the table outgrows the broadcast threshold.
        """
        df = conform_to_schema(df, self.schema).filter(
            col("region").isin(list(fingerprints))
        )
        sizes = dict(
            df.groupBy("region").agg(F.sum(estimate_row_bytes(self.schema))).collect()
        )
        existing, updates = self.parts(), {
            region: PartitionMetadata(source, sizes.get(region, 0), 1)
            for region, source in fingerprints.items()
        }
        num_buckets = max((meta.buckets for meta in existing.values()), default=1)
        if num_buckets == 1 and sum(
            meta.size for meta in (existing | updates).values()
        ) > BROADCAST_BYTES.get(df.sparkSession):
            num_buckets = get_partition_count(df)
            df, updates = (
                df.union(self.read(existing.keys() - updates.keys())),
                existing | updates,
            )
        metadata_json = {
            region: json.dumps(meta._replace(buckets=num_buckets))
            for region, meta in updates.items()
        }
        with self._new_version() as version_dir:
            self._write_buckets(
                df.withColumn("region_key", col("region")), num_buckets, version_dir
            )
            self._point_to(
                {**dict.fromkeys(updates), **self._folders_in(version_dir)},
                metadata_json,
            )

    def lookup(self, regions: Collection[str]) -> JoinLookup:
        """Return a join lookup over the current rows of the given regions."""
        metadata = [meta for region, meta in self.parts().items() if region in regions]
        size_bytes = sum(meta.size for meta in metadata)
        num_buckets = max((meta.buckets for meta in metadata), default=1)
        if num_buckets == 1 or size_bytes <= BROADCAST_BYTES.get(self.folder.spark):
            return JoinLookup(
                self.read(regions), self._keys, stored=True, size=size_bytes
            )
        return BucketedLookup(
            self._read_buckets(regions, num_buckets),
            self._keys,
            stored=True,
            size=size_bytes,
        )

    def _write_buckets(
        self, df: DataFrame, num_buckets: int, version_dir: SharedPath
    ) -> None:
        if num_buckets == 1:
            return df.repartition("region").write.parquet(
                str(version_dir), partitionBy="region"
            )
        bucket_keys = self._bucket_keys
        table_name = f"tidemark_write_{uuid.uuid4().hex}"
        writer = (
            df.repartition(num_buckets, *bucket_keys)
            .write.bucketBy(num_buckets, bucket_keys)
            .sortBy(bucket_keys)
        )
        writer.saveAsTable(
            table_name, "parquet", partitionBy="region", path=str(version_dir)
        )
        # The table is external, so dropping it removes the catalog entry but keeps the files.
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def _read_buckets(self, regions: Collection[str], num_buckets: int) -> DataFrame:
        """Read the buckets through a catalog table unique to this snapshot, so the DataFrame ignores later writes."""
        spark = self.folder.spark
        folders = self._folders_to_read(regions)
        table_name = (
            f"tidemark_lookup_{hashlib.sha256(repr(folders).encode()).hexdigest()[:24]}"
        )
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )
        bucket_keys = ", ".join(self._bucket_keys)
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, region_key string, folder_no int) USING parquet
            PARTITIONED BY (folder_no) CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {num_buckets} BUCKETS
            LOCATION {_quote_sql_string(str(self.folder))}""")
        partition_specs = (
            f"PARTITION (folder_no = {n}) LOCATION {_quote_sql_string(folder)}"
            for n, folder in enumerate(folders)
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return (
            spark.table(table_name)
            .withColumn("region", col("region_key"))
            .select(*self.schema.names)
        )


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
