import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import frame
from tests.compare import collect_records, collect_tuples
from tidemark.operators.skew import (
    JoinLookup,
    RangePartitionedWindow,
    with_global_row_number,
    repartition_by_keys,
)
from tidemark.settings import BROADCAST_BYTES


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, at_either_size, how):
    facts_df = frame(
        spark,
        [("hot", i) for i in range(40)] + [("cold", 1), ("unknown", 2), (None, 3)],
        "key string, n int",
    )
    lookup_df = frame(
        spark,
        [("hot", "a"), ("hot", "b"), ("cold", "c"), ("unused", "d"), (None, "e")],
        "key string, v string",
    )
    assert collect_records(
        JoinLookup(lookup_df, ["key"]).join(facts_df, how)
    ) == collect_records(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("key", ["hot", None])
def test_hot_key_is_distributed_across_partitions_when_lookup_is_not_broadcast(
    spark, as_if_large, key
):
    facts_df = frame(spark, [(key,)] * 400, "key string").repartition(8)
    lookup = JoinLookup(frame(spark, [("hot", 1)], "key string, v int"), ["key"])
    partition_sizes = collect_tuples(
        lookup.join(facts_df, "left").groupBy(spark_partition_id()).count(), "count"
    )
    assert not lookup.is_small
    assert max(partition_sizes)[0] <= 200


@pytest.mark.parametrize(
    "payload",
    [
        "repeat('x', n)",
        "sequence(1, n)",
        "array(struct(repeat('x', n)))",
        "map(1, repeat('x', n))",
    ],
)
def test_lookup_size_is_measured_in_bytes(spark, configure, payload):
    configure({BROADCAST_BYTES.key: "10000"})
    small_df, large_df = (
        spark.range(3).withColumn("n", lit(n)).selectExpr("id", f"{payload} AS v")
        for n in (1, 5000)
    )
    assert (
        JoinLookup(small_df, ["id"]).is_small
        and not JoinLookup(large_df, ["id"]).is_small
    )


def test_repartition_uses_max_of_shuffle_partitions_and_default_parallelism(
    spark, configure
):
    for shuffle_partitions, expected in [
        ("300", 300),
        ("1", spark.sparkContext.defaultParallelism),
    ]:
        configure({"spark.sql.shuffle.partitions": shuffle_partitions})
        assert (
            repartition_by_keys(spark.range(5), "id").rdd.getNumPartitions() == expected
        )


def test_global_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    values = random.Random(5).sample(range(10_000), 300)
    df = frame(spark, [(value,) for value in values], "value int")
    assert collect_tuples(
        with_global_row_number(df, ["value"], "n", after=41), "n", "value"
    ) == list(enumerate(sorted(values), 42))
    assert with_global_row_number(df.limit(0), ["value"], "n").isEmpty()


def test_running_aggregates_span_range_partitions_of_hot_key(spark, as_if_large):
    rng = random.Random(6)
    values = {
        key: [rng.randint(-50, 50) for _ in range(size)]
        for key, size in [("a", 3), ("hot", 200), ("z", 20)]
    }
    rows = [
        (key, i, value)
        for key, series in values.items()
        for i, value in enumerate(series)
    ]
    window = RangePartitionedWindow(
        frame(spark, rows, "key string, at int, value int"), ["key"], ["at"]
    )
    window.add_running("total", "sum", "value")
    window.add_running("lowest", "min", "value")
    window.add_running("before", "max", "at", include_own=False)
    assert collect_tuples(window.rows, "key", "at", "total", "lowest", "before") == [
        (key, i, running_sum, running_min, i - 1 if i else None)
        for key, series in values.items()
        for i, (running_sum, running_min) in enumerate(
            zip(accumulate(series), accumulate(series, min))
        )
    ]
