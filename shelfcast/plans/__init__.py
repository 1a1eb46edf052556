"""Jobs and reports, grouped by domain. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output take an `output_dir`, which defaults to a scratch directory in shared storage that lasts for
the lifetime of the application. Where a result can be expressed in SQL, a DuckDB file named after the function sits
next to its module as an independent reference implementation, which the tests compare against.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_expected_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
