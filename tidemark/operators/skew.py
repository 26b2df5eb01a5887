"""Skew-resistant joins and running aggregates, for data in which one key holds a large share of the rows."""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from tidemark.functions.sizes import estimate_row_bytes
from tidemark.runtime import checkpoint_dataframe
from tidemark.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# Hot keys are counted by hash bucket, which bounds the size of the result regardless of key cardinality.
KEY_BUCKETS = 2**20

SortOrder = Sequence[Column | str]


class JoinLookup:
    """The smaller side of an equi-join, materialised once and sized to choose the join strategy.

    A table of up to ``spark.tidemark.broadcastBytes`` is broadcast, so the facts are not shuffled.
    Otherwise both sides are shuffled, and each key with more than ``spark.tidemark.hotKeyRows`` fact
    rows is salted across as many tasks as it needs. Only the lookup rows for hot keys are replicated.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        stored: bool = False,
        size: int | None = None,
    ):
        """Checkpoint the table unless it is already ``stored``, and estimate its ``size`` in bytes unless given."""
        self.table = table if stored else checkpoint_dataframe(table)
        self.keys = list(keys)
        if size is None:
            size = (
                self.table.agg(F.sum(estimate_row_bytes(table.schema))).collect()[0][0]
                or 0
            )
        self.size = size
        self.is_empty = size == 0
        self.is_small = size <= BROADCAST_BYTES.get(table.sparkSession)

    def thinned(self, transform: Callable[[DataFrame], DataFrame]) -> JoinLookup:
        """Return a copy with ``transform`` applied to the table. It must not change the keys or enlarge any row."""
        transformed = copy.copy(self)
        transformed.table = transform(self.table)
        return transformed

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        hot_key_source: DataFrame | HotKeyDetector | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``facts`` on the keys and an optional ``condition``. ``how`` is inner, left, left_semi or left_anti.

        Hot keys are detected in the facts, or in a ``hot_key_source`` with similar keys that is cheaper to scan.
        A stream cannot be counted in advance, so only the keys that are hot in ``hot_key_source`` are salted.
        """
        if self.is_small:
            return _join_on_keys(
                facts, broadcast(self.table), self.keys, how, condition
            )
        detector = (
            hot_key_source
            if isinstance(hot_key_source, HotKeyDetector)
            else HotKeyDetector(
                facts if hot_key_source is None else hot_key_source, self
            )
        )
        if detector.rows.isStreaming:
            return _join_on_keys(
                facts, self.table.hint("merge"), self.keys, how, condition
            )
        hot_buckets = broadcast(detector.of(self))

        def with_shards(rows: DataFrame) -> DataFrame:
            return (
                rows.withColumn("_bucket", _bucket(self.keys))
                .join(hot_buckets, "_bucket", "left")
                .drop("_bucket")
            )

        # The salt must be deterministic across task retries.
        hashable_cols = [
            col(f"`{name}`")
            for name, dtype in facts.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), "_shards")
        salted = (
            with_shards(facts)
            .withColumn("_salt", when(col("_shards").isNotNull(), salt))
            .drop("_shards")
        )
        return self._join_salted(salted, with_shards(self.table), how, condition).drop(
            "_salt"
        )

    def _join_salted(
        self, facts: DataFrame, table: DataFrame, how: str, condition: Column | None
    ) -> DataFrame:
        """Join on the keys and ``_salt``, replicating each lookup row once per shard.

        For a hot key, the facts' ``_salt`` is less than the table's ``_shards``. For other keys both are null.
        """
        replicated = table.withColumn(
            "_salt", expr("explode(sequence(0L, coalesce(_shards, 1) - 1))")
        ).drop("_shards")
        return _join_on_keys(
            facts.fillna({"_salt": 0}),
            replicated.hint("merge"),
            [*self.keys, "_salt"],
            how,
            condition,
        )


class BucketedLookup(JoinLookup):
    """A lookup whose table is bucketed by its join keys, so that a left join can avoid shuffling it.

    Facts are shuffled to their key's bucket. A hot key would skew that bucket, so the lookup rows for hot keys are
    broadcast instead, if they are small enough, and the corresponding facts are distributed across all buckets.
    """

    def _join_salted(
        self, facts: DataFrame, table: DataFrame, how: str, condition: Column | None
    ) -> DataFrame:
        hot_lookup = JoinLookup(
            table.dropna(subset="_shards").drop("_shards"), self.keys
        )
        if how != "left" or not hot_lookup.is_small:
            return super()._join_salted(facts, table, how, condition)
        first_key = self.table.schema[self.keys[0]]
        value_cols = self.table.drop(*self.keys).columns
        is_cold = isnull("_salt")
        original_keys = {key: col(f"_own_{key}") for key in self.keys}
        hot_joined = hot_lookup.join(facts, "left", condition=condition)
        hot_joined = hot_joined.withColumnsRenamed(
            {name: f"_own_{name}" for name in (*self.keys, *value_cols)}
        )
        # Spark would optimise a constant key out of the join, and the remaining keys would not match the bucketing.
        routing_keys = {
            key: when(is_cold, original) for key, original in original_keys.items()
        }
        salted_key = F.hash(*original_keys.values(), "_salt").cast(first_key.dataType)
        routed = hot_joined.withColumns(
            routing_keys
            | {first_key.name: routing_keys[first_key.name].otherwise(salted_key)}
        )
        cold_condition = is_cold if condition is None else is_cold & condition
        output_cols = {
            name: coalesce(f"_own_{name}", name) for name in value_cols
        } | original_keys
        joined = _join_on_keys(
            routed, self.table.hint("merge"), self.keys, "left", cold_condition
        )
        return joined.withColumns(output_cols).select(*facts.columns, *value_cols)


class HotKeyDetector:
    """Detects hot join keys in ``rows`` for several lookups in one scan, which is skipped if all lookups are small."""

    def __init__(self, rows: DataFrame, *lookups: JoinLookup):
        self.rows = rows
        self._lookups = [lookup for lookup in lookups if not lookup.is_small]

    def of(self, lookup: JoinLookup) -> DataFrame:
        """Return each hot hash ``_bucket`` of a lookup's keys and its ``_shards`` count; at most ``KEY_BUCKETS`` rows."""
        return self._counted.filter(col("_lookup") == self._lookups.index(lookup)).drop(
            "_lookup"
        )

    @cached_property
    def _counted(self) -> DataFrame:
        buckets = posexplode(
            array(*(_bucket(lookup.keys) for lookup in self._lookups))
        ).alias("_lookup", "_bucket")
        shards = ceil(count("*") / HOT_KEY_ROWS.get(self.rows.sparkSession)).alias(
            "_shards"
        )
        return checkpoint_dataframe(
            self.rows.select(buckets)
            .groupBy("_lookup", "_bucket")
            .agg(shards)
            .filter("_shards > 1")
        )


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_BUCKETS))


def _join_on_keys(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return facts.join(table, keys, how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return facts.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(*key_aliases.values())


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows into the session's number of shuffle partitions, with at least one partition per core.

    The count is explicit because adaptive query execution coalesces small partitions, which hurts when
    the rows are small but about to be exploded or expensive to process.
    """
    return rows.repartition(get_partition_count(rows), *keys)


def get_partition_count(rows: DataFrame) -> int:
    """Return the number of partitions that :func:`repartition_by_keys` produces."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of rows that are expensive to decode, if it has fewer input splits than there are cores."""
    needs_repartition = (
        scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_by_keys(scan, key) if needs_repartition else scan


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Keep each group's first ``n`` rows, numbered from 1 in ``place``.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(f"place <= {n}")


def with_global_row_number(
    rows: DataFrame, order: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Sort all rows and number them consecutively from ``after + 1``, without a single-partition window.

    Each sorted partition numbers its own rows, which are then offset by the row counts of the preceding
    partitions. Only per-partition counts are collected to the driver.
    """
    index_cols = {
        "_part": spark_partition_id(),
        "_counter": monotonically_increasing_id(),
    }
    indexed = checkpoint_dataframe(rows.orderBy(*order).withColumns(index_cols))
    offsets = {}
    for partition_id, row_count, max_id in sorted(
        indexed.groupBy("_part").agg(count("*"), F.max("_counter")).collect()
    ):
        after += row_count
        offsets[partition_id] = after - max_id
    offsets_json = json.dumps(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return indexed.selectExpr(
        *rows.columns,
        f"_counter + from_json('{offsets_json}', 'array<bigint>')[_part] AS {name}",
    )


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle. Duplicates across batches remain."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())


def first_sightings(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream over its entire history, emitting each distinct row once.

    Rows are deduplicated locally first, because a streaming ``dropDuplicates`` alone would shuffle every duplicate.
    """
    return deduplicate_within_partitions(stream).dropDuplicates()


class RangePartitionedWindow:
    """An ordered window per key, for running aggregates that never need all of a key's rows in one task.

    The rows are range-partitioned evenly, regardless of key boundaries. Each partition is aggregated on
    its own and then combined with the carry-over from earlier partitions. Only keys that span a partition
    boundary have a carry-over, so there are fewer such rows than partitions. Keys must not be null. The
    input is read twice, first to sample the range boundaries, so checkpoint it if it is expensive.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: SortOrder):
        self._keys = list(keys)
        self._in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
        partitioned = rows.repartitionByRange(*keys, *order)
        self._sliced = checkpoint_dataframe(
            partitioned.withColumn("_slice", spark_partition_id())
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self._sliced.drop("_slice")

    def add_running(
        self, name: str, aggregate: str, value_sql: str, include_own: bool = True
    ) -> None:
        """Add the running ``sum``, ``min`` or ``max`` of ``value_sql`` within each key.

        The frame includes the current row and its ties. If ``include_own`` is false, it ends at the preceding row.
        """
        agg_func, combine_sql = {
            "sum": (F.sum, "coalesce(_within + _carried, _within, _carried)"),
            "min": (F.min, "least(_within, _carried)"),
            "max": (F.max, "greatest(_within, _carried)"),
        }[aggregate]
        window = (
            self._in_slice
            if include_own
            else self._in_slice.rowsBetween(Window.unboundedPreceding, -1)
        )
        self._add(
            name,
            agg_func(expr(value_sql)).over(window),
            agg_func,
            value_sql,
            combine_sql,
        )

    def add_rank(self, name: str) -> None:
        """Add the row's rank within its key, starting at 1. Ties share a rank and leave a gap."""
        self._add(
            name,
            rank().over(self._in_slice),
            F.sum,
            "1",
            "_within + coalesce(_carried, 0)",
        )

    def _add(
        self,
        name: str,
        local_agg: Column,
        agg_func: Callable[..., Column],
        value_sql: str,
        combine_sql: str,
    ) -> None:
        partition_key = [*self._keys, "_slice"]
        preceding_partitions = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            self._sliced.groupBy(*partition_key)
            .agg(agg_func(expr(value_sql)).alias("_total"))
            .select(
                *partition_key,
                agg_func("_total").over(preceding_partitions).alias("_carried"),
            )
            .filter("_carried IS NOT NULL")
        )
        self._sliced = (
            self._sliced.withColumn("_within", local_agg)
            .join(broadcast(carry_over), partition_key, "left")
            .withColumn(name, expr(combine_sql))
            .drop("_within", "_carried")
        )
