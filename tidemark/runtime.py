"""Spark session setup, shared scratch storage and checkpointing."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import warnings
import weakref
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidemark.own_files import JobScope, ManagedFolder
from tidemark.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writer options for tables of hashes, which benefit from neither dictionary encoding nor statistics-based skipping.
PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A landing folder has thousands of small subfolders; avoid launching a listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A single run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_folder_lock = threading.Lock()
_setting_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_folders_by_dataframe: weakref.WeakKeyDictionary[DataFrame, ManagedFolder] = (
    weakref.WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("tidemark").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A cluster must name that folder, because every executor has to reach it. Only a local session
    falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        current_dir = context.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            context.setCheckpointDir(
                configured_dir or _create_local_folder(context.master)
            )
            if urlparse(
                context.getCheckpointDir()
            ).scheme == "file" and not context.master.startswith("local"):
                warnings.warn(
                    f"{CHECKPOINT_SETTING} is a local path; it must be mounted on every executor."
                )
        return context.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="tidemark-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused scratch path in the shared folder. It is cleaned up when the caller's ``JobScope`` ends."""
    return str(_new_scratch_folder(spark, prefix).path)


def _new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder.below(
        SharedPath(spark, get_shared_folder(spark)), f"{prefix}-"
    )
    if scope := JobScope.current():
        scope.own(folder)
    return folder


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if scope := JobScope.current():
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        _folders_by_dataframe[checkpointed_df] = ManagedFolder(
            SharedPath(df.sparkSession, checkpoint_path)
        )
        scope.own(_folders_by_dataframe[checkpointed_df])
    return checkpointed_df


def written(
    df: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialise ``df`` as Parquet, by default in the shared folder, and read it back.

    Unlike a checkpoint, the result supports pruning in later steps, and its size statistics come from its files
    rather than an inherited estimate, which iterative joins would inflate without bound. Upstream shuffle files
    are released immediately. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    if folder is None:
        scratch_folder = _new_scratch_folder(spark, "step")
        materialised_df = written(df, str(scratch_folder.path), options)
        _folders_by_dataframe[materialised_df] = scratch_folder
        return materialised_df
    with unless_set(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def kept(df: DataFrame) -> DataFrame:
    """Retain the files of a :func:`written` or :func:`checkpoint_dataframe` result beyond the current ``JobScope``."""
    JobScope.current().hand_on(_folders_by_dataframe[df])
    return df


def delete_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files that :func:`written` stored in the shared folder for ``dfs``, which must not be read again."""
    for df in dfs:
        _folders_by_dataframe.pop(df).remove()


@contextmanager
def unless_set(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session already has one. It is unset when the last thread exits."""
    ref_key = spark, setting
    with _setting_lock:
        is_managed = (
            ref_key in _setting_ref_counts or spark.conf.get(setting, None) is None
        )
        if is_managed:
            spark.conf.set(setting, value)
            _setting_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        with _setting_lock:
            if is_managed:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    All actions finish before this returns or raises the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
