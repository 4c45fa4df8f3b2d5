"""Shared test helpers for building, inspecting and comparing DataFrames."""

from __future__ import annotations

import contextlib
import io
import math
import tracemalloc
from collections.abc import Callable, Generator
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(actual.columns, left, right)
            if not _values_equal(a, b)
        }
        assert not differences, f"{differences} in the row that begins with {left[:3]}"


def from_pandas(
    spark: SparkSession, pdf: pd.DataFrame, num_partitions: int = 3
) -> DataFrame:
    """Convert a pandas DataFrame to a repartitioned Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(num_partitions)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect the rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indices]))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def run_on_block(fit: Generator, block: dict) -> Any:
    """Run a fit generator on a single block, passing each scan only the arrays it requests."""
    aggregates = None
    try:
        while True:
            scan = fit.send(aggregates)
            block |= {name: compute(block) for name, compute in scan.keeps.items()}
            aggregates = scan.kernel({name: block[name] for name in scan.reads})
    except StopIteration as stop:
        return stop.value


def measure_peak_memory(func: Callable[[], Any]) -> int:
    """Call the function and return its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_one_hot_block(num_rows: int) -> dict:
    """Build a training block with 4 continuous features and 100 one-hot indicators."""
    rng = np.random.default_rng(8)
    indicators = (
        rng.integers(cardinality, size=num_rows) == np.arange(cardinality)[:, None]
        for cardinality in (10, 40, 50)
    )
    features = np.vstack([rng.normal(size=(4, num_rows)), *indicators])
    labels = features[0] + 3 * features[4] + rng.logistic(size=num_rows) > 1
    return {
        "numbers": features,
        "fold": rng.integers(4, size=num_rows, dtype=np.int8),
        "label": labels.astype(np.int8),
    }
