"""Append-only Parquet tables with idempotent batch writes."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, desc, lit, xxhash64
from pyspark.sql.types import StructType

from tidemark.operators.skew import JoinLookup, top_n_per_group
from tidemark.own_files import VacuumSnapshot, writing_below
from tidemark.paths import SharedPath
from tidemark.sinks.frames import conform_to_schema, create_empty_df
from tidemark.sinks.region_table import PAGE_ROWS

COMPACTION_INTERVAL = 25
ROUTING_CHECKSUM_COLUMN = "route_checksum"

# Lookups of up to this many keys use the Parquet page index. Larger ones fall back to a scan.
MAX_LOOKUP_KEYS = 1000


def format_batch_name(batch: int | str) -> str:
    """Format a batch number or run id for use in a folder name. Numbers are zero-padded to sort numerically."""
    name = f"{batch:010d}" if isinstance(batch, int) else batch
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and may go on with those, '_', '.' and '-'."
        )
    return name


class BatchLog:
    """An append-only log with one atomically committed subfolder per batch.

    Appending under an existing batch name is a no-op, so a retried run or a replayed micro-batch
    creates no duplicates. Existing files are never rewritten, so the log can be read as a stream.

    ``routed_by`` partitions each batch by a checksum of the given string column, so that a stream can read a
    single value. The column is also stored in the files, where nulls and empty strings remain distinct.
    ``sorted_by`` sorts each file by the given column and uses small pages, so filters on it can skip most pages.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        routed_by: str | None = None,
        sorted_by: str | None = None,
    ):
        self.folder = folder
        self._ddl = schema
        self._routed_by = routed_by
        self._sorted_by = sorted_by

    @cached_property
    def schema(self) -> StructType:
        """The schema of the appended rows."""
        return StructType.fromDDL(self._ddl)

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        return [name.removeprefix("batch=") for name in self.folder.names()]

    def has(self, batch: int | str) -> bool:
        """Return whether the batch exists."""
        return self._batch_folder(batch).exists()

    def append(self, df: DataFrame, batch: int | str | None = None) -> None:
        """Write ``df`` as ``batch`` unless that batch already exists. Defaults to the next batch number."""
        target = self._batch_folder(len(self.batches()) if batch is None else batch)
        if target.exists():
            return
        partition_cols = (
            {ROUTING_CHECKSUM_COLUMN: crc32(self._routed_by)} if self._routed_by else {}
        )
        df = conform_to_schema(df, self.schema).withColumns(partition_cols)
        options = {}
        if self._sorted_by:
            df = df.sortWithinPartitions(*partition_cols, self._sorted_by)
            options = {"parquet.page.row.count.limit": PAGE_ROWS}
        with writing_below(self.folder, "_draft-") as staging_folder:
            df.write.partitionBy(*partition_cols).options(**options).parquet(
                str(staging_folder)
            )
            staging_folder.publish_as(target)

    def clean(self) -> list[str]:
        """Delete and return the folders left by this process's interrupted appends. Batches are never deleted."""
        return VacuumSnapshot(self.folder).remove_all_but()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows with their ``batch`` column, optionally only from batches numbered below ``before``.

        A missing log is read as empty.
        """
        df = self._load([self.folder] if before != 0 and self.folder.exists() else [])
        return (
            df
            if before is None
            else df.filter(col("batch") < format_batch_name(before))
        )

    def read_batches(self, batches: Iterable[int | str]) -> DataFrame:
        """Read the given batches without listing the others."""
        return self._load(
            [self._batch_folder(batch) for batch in batches if self.has(batch)]
        )

    def read_routes(self, partitions: Iterable[tuple[str, str]]) -> DataFrame:
        """Read existing partitions given as ``(batch, value)`` pairs. Without ``routed_by``, read whole batches."""
        paths = (
            f"{self._batch_folder(batch)}/{self._route(value)}"
            for batch, value in partitions
        )
        return self._load(sorted(set(paths)))

    def _route(self, value: str) -> str:
        return (
            f"{ROUTING_CHECKSUM_COLUMN}={zlib.crc32(value.encode())}"
            if self._routed_by
            else ""
        )

    def _load(self, folders: Sequence[SharedPath | str]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self._ddl}, batch string"
        reader = spark.read.schema(schema).option("basePath", str(self.folder))
        return (
            reader.parquet(*map(str, folders)).drop(ROUTING_CHECKSUM_COLUMN)
            if folders
            else create_empty_df(spark, schema)
        )

    def stream(self, routing_value: str | None = None) -> DataFrame:
        """Stream whole batches from the start of the log, optionally filtered to one ``routed_by`` value."""
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if routing_value is None:
            return reader.parquet(str(self.folder.make_folder()))
        if not self._routed_by:
            raise ValueError(
                "Only a log that is routed by a column can be streamed for one of its values."
            )
        partition_glob = (
            f"{self.folder.make_folder()}/batch=*/{self._route(routing_value)}"
        )
        return reader.parquet(partition_glob).filter(
            col(self._routed_by) == routing_value
        )

    def _batch_folder(self, batch: int | str) -> SharedPath:
        return self.folder / f"batch={format_batch_name(batch)}"


class UpsertTable:
    """A merge-on-read table for streams: micro-batches store only changes, and reads return the latest row per key.

    A batch whose number is a multiple of a power of ``merge_every`` compacts that many batches, ending with itself.
    Readers therefore open few batches, and write amplification is logarithmic in the number of batches.
    Files are sorted by a hash of ``lookup_keys``, the key columns that :meth:`read` filters on.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.changes = BatchLog(
            folder, f"{schema}, deleted boolean, key_hash bigint", sorted_by="key_hash"
        )
        self._keys = keys
        self._key_hash = xxhash64(*lookup_keys or keys)
        self._merge_every = merge_every

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df`` by key. Rows with ``deleted`` set to true are tombstones that delete their key."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        df = conform_to_schema(df, self.changes.schema[:-1]).withColumn(
            "key_hash", self._key_hash
        )
        if self._span(batch) > 1:
            previous_df = self._merged_batches(
                batch - 1, after=batch - self._span(batch)
            )
            df = self._latest(
                previous_df.unionByName(
                    df.withColumn("batch", lit(format_batch_name(batch)))
                )
            )
        self.changes.append(df, batch)

    def read(
        self, before: int | None = None, matching: JoinLookup | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        If ``matching`` is given, return only the rows that match it on ``lookup_keys``.
        """
        last_batch = (
            max(map(int, self.changes.batches()), default=-1)
            if before is None
            else before - 1
        )
        changes_df = self._merged_batches(last_batch)
        if matching:
            hashes = [
                row[0]
                for row in matching.table.select(self._key_hash)
                .coalesce(1)
                .take(MAX_LOOKUP_KEYS + 1)
            ]
            if len(hashes) <= MAX_LOOKUP_KEYS:
                changes_df = changes_df.filter(
                    f"key_hash IN ({', '.join(map(str, hashes)) or 'NULL'})"
                )
            changes_df = matching.join(changes_df, "left_semi")
        return (
            self._latest(changes_df)
            .filter("NOT deleted")
            .drop("deleted", "key_hash", "batch")
        )

    def _span(self, batch: int) -> int:
        """Return the number of batches compacted into ``batch``, including itself."""
        span = 1
        while batch and batch % (span * self._merge_every) == 0:
            span *= self._merge_every
        return span

    def _merged_batches(self, last_batch: int, after: int = -1) -> DataFrame:
        batches = []
        while last_batch > after:
            batches.append(last_batch)
            last_batch -= self._span(last_batch) if self.changes.has(last_batch) else 1
        return self.changes.read_batches(batches)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return top_n_per_group(changes_df, self._keys, [desc("batch")], 1).drop("place")
