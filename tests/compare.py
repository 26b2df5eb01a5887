"""Helpers for collecting and comparing query results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb

from tidemark.sources.tables import TABLE_SCHEMAS


def collect_records(df):
    """Collect a DataFrame as a list of dicts in deterministic order."""
    return sorted(df.toArrow().to_pylist(), key=_sort_key)


def collect_tuples(df, *columns):
    return [
        tuple(record.values())
        for record in collect_records(df.select(*columns or df.columns))
    ]


def collect_mapping(df, key, value):
    """Collect the ``key`` and ``value`` columns as a dict, asserting that the keys are unique."""
    pairs = collect_tuples(df, key, value)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def collect_sql_records(sql, data_dir):
    """Run a DuckDB query on the input tables and return its sorted rows. Fails instead of spilling to disk."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return sorted(connection.sql(sql).to_arrow_table().to_pylist(), key=_sort_key)


@contextmanager
def running_ahead(request, compute):
    """Submit ``compute(name)`` for each selected test in the module and yield the futures, keyed by name.

    Several run concurrently because a single one leaves cores idle.
    """
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [
        item.callspec.params["name"]
        for item in selected_items
        if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    try:
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_query_and_sql_records(spark, data_root, query, sql):
    """Return the results of a Spark query and its reference SQL.

    The smallest scale factor is used when the SQL cross joins points with polygon edges.
    """
    data_dir = f"{data_root}/{'sf0.001' if 'point_distances' in sql else 'sf0.01'}"
    return collect_records(query(spark, data_dir)), collect_sql_records(sql, data_dir)


def assert_same_records(actual, expected):
    assert len(actual) == len(expected)
    assert [
        (found, wanted)
        for found, wanted in zip(actual, expected)
        if not _values_match(found, wanted)
    ] == []


def _sort_key(value):
    if isinstance(value, (dict, list)):
        return 1, tuple(
            map(_sort_key, value.values() if isinstance(value, dict) else value)
        )
    return (
        (0,)
        if value is None
        else (1, round(value, 5) if isinstance(value, float) else value)
    )


def _values_match(found, wanted):
    if type(found) is not type(wanted):
        return False
    if isinstance(found, dict):
        return list(found) == list(wanted) and _values_match(
            list(found.values()), list(wanted.values())
        )
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return (
        math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
        if isinstance(found, float)
        else found == wanted
    )


def sum_scan_metric(df, metric="numOutputRows", column=None):
    """Execute a DataFrame and sum a metric over its file scans. Adaptive query execution must be disabled.

    If ``column`` is given, only scans whose schema contains it are counted.
    """
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.metrics().contains("numFiles")
    ]
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if (column or "") in scan.schema().toDDL()
    )
