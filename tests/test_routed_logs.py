from collections import Counter

import pytest

from tests.builders import frame
from tidemark.paths import SharedPath
from tidemark.sinks.logs import BatchLog

LOG_SCHEMA = "id bigint, region string"
ROWS = [
    (1, "reef"),
    (2, "bay"),
    (3, None),
    (4, ""),
    (5, "a/b=é*"),
    (6, "reef"),
    (6, "reef"),
]


@pytest.fixture
def log(spark, tmp_path):
    return BatchLog(
        SharedPath(spark, str(tmp_path / "log")), LOG_SCHEMA, routed_by="region"
    )


def consume_stream(log, region, checkpoint_dir):
    """Resume the region's stream from its checkpoint and return the sorted output ids and the input row count."""
    ids = []
    writer = log.stream(region).writeStream.foreachBatch(
        lambda batch_df, _: ids.extend(row.id for row in batch_df.collect())
    )
    query = (
        writer.option("checkpointLocation", str(checkpoint_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sorted(ids), sum(progress.numInputRows for progress in query.recentProgress)


def test_partitioning_preserves_rows(spark, log):
    log.append(frame(spark, [], LOG_SCHEMA))
    assert log.read().isEmpty()
    log.append(frame(spark, ROWS, LOG_SCHEMA))
    assert log.read().columns == ["id", "region", "batch"]
    assert Counter(map(tuple, log.read().drop("batch").collect())) == Counter(ROWS)


def test_stream_reads_only_requested_partition(spark, log, tmp_path, configure):
    configure({"spark.sql.parquet.filterPushdown": "false"})
    assert consume_stream(log, "reef", tmp_path / "reef") == ([], 0)
    log.append(frame(spark, ROWS, LOG_SCHEMA))
    assert consume_stream(log, "reef", tmp_path / "reef") == ([1, 6, 6], 3)
    log.append(frame(spark, [(7, "bay"), (8, "reef")], LOG_SCHEMA))
    assert consume_stream(log, "reef", tmp_path / "reef") == ([8], 1)
    assert consume_stream(log, "a/b=é*", tmp_path / "odd") == ([5], 1)


def test_unpartitioned_log_rejects_streaming_by_partition(log):
    with pytest.raises(ValueError):
        BatchLog(log.folder, LOG_SCHEMA).stream("reef")
