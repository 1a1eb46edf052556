"""Shared test helpers for collecting and comparing query results."""

import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pandas as pd


def day(number):
    """Return the date of the given 1-based day of 2025. Day 1 is a Wednesday."""
    return date(2025, 1, 1) + timedelta(days=number - 1)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def read_pandas(data_dir, table_name):
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two row collections match, ignoring order and comparing floats within a relative or absolute tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        rows_match = left == right or all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"\n{left}\n{right}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    # Sort by non-double columns first so that floating-point error cannot change how rows are paired.
    columns = [
        name
        for name, dtype in sorted(df.dtypes, key=lambda column: column[1] == "double")
    ]
    assert_same_rows(
        *(
            zip(*(table[name].to_pylist() for name in columns))
            for table in (actual, expected)
        )
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_input_batch(spark, rows, schema, input_dir):
    """Append the rows to a stream's input directory as a single Parquet file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        input_dir
    )


def fail_on_second_batch(job, after_merge):
    """Patch a job to fail immediately before or after merging its second batch."""
    original_merge = job.table.merge

    def failing_merge(rows, combine, source, sequence, **options):
        if sequence != 1 or after_merge:
            original_merge(rows, combine, source, sequence, **options)
        if sequence == 1:
            raise RuntimeError("stopped for the test")

    job.table.merge = failing_merge
    return job


def _row_sort_key(row):
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
