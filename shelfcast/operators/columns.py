"""Helpers for selecting, casting and reshaping columns."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, ifnull, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.errors import SchemaError

NUMERIC_TYPES = (NumericType,)
BOOLEAN_TYPES = (BooleanType,)
STRING_TYPES = (StringType,)
DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# Standard column names for the series ID, date and target of every forecasting panel.
SERIES_KEY = ["unique_id", "ds"]
PANEL_COLUMNS = [*SERIES_KEY, "y"]


def quoted(name: str) -> str:
    """Quote a column name for use in SQL strings, which are much faster to build than `Column` calls on wide tables."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `SchemaError` listing all missing columns, if there are any."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"Missing columns {missing}; the input has {df.columns}")


def get_columns_by_type(
    df: DataFrame, data_types: tuple[type, ...], without: Iterable[str] = ()
) -> list[str]:
    """Return the names of columns with the given types, such as `NUMERIC_TYPES + BOOLEAN_TYPES`, in schema order."""
    excluded = set(without)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in excluded
    ]


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike `dropna`, the predicate is pushed down to the scan."""
    require_columns(df, columns)
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def to_panel(
    df: DataFrame,
    series_col: str,
    date_col: str,
    target_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the series, date and target columns as `unique_id`, `ds` and `y`, followed by `extra_cols`."""
    require_columns(df, [series_col, date_col, target_col, *extra_cols])
    return df.select(series_col, date_col, target_col, *extra_cols).toDF(
        *PANEL_COLUMNS, *extra_cols
    )


def drop_text_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select only the numeric, boolean and datetime columns, plus any listed in `keep`."""
    selected_cols = {
        *get_columns_by_type(df, NUMERIC_TYPES + BOOLEAN_TYPES + DATETIME_TYPES),
        *keep,
    }
    return df.select([name for name in df.columns if name in selected_cols])


def model_ready(df: DataFrame, drop: Sequence[str] = (), fill: float = 0) -> DataFrame:
    """Drop text columns and any in `drop` that exist, cast booleans to integers, and fill numeric nulls with `fill`."""
    features_df = drop_text_columns(df.drop(*drop))
    return features_df.withColumns(
        {
            name: col(name).cast("int")
            for name in get_columns_by_type(features_df, BOOLEAN_TYPES)
        }
    ).fillna(fill)


def fill_nulls(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant or an expression per column."""
    return df.withColumns(
        {name: ifnull(name, lit(fill)) for name, fill in fill_values.items()}
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each input row into `rows`, which map names to columns or literals."""
    return inline(
        array(
            [
                struct([lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (`column_name`, `value`) rows, so that a single aggregation covers all of them."""
    doubles_df = df.selectExpr(
        [f"double({name}) AS {name}" for name in map(quoted, columns)]
    )
    return doubles_df.unpivot([], None, "column_name", "value")


def collection_literal(value: object, data_type: str | DataType) -> Column:
    """Build a literal from a list or mapping. The value is sent to the JVM in a single call, regardless of its size."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = collection_literal(
        [dict(zip(struct_type.names, row)) for row in rows], ArrayType(struct_type)
    )
    return spark.range(1, numPartitions=1).select(inline(records))
