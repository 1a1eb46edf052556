"""Grouped aggregation and deduplication. Partial aggregation before the shuffle keeps hot keys from causing skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    expr,
    max_by,
    min_by,
    stddev_samp,
    struct,
    var_samp,
)

from shelfcast.functions.numeric import total
from shelfcast.operators.columns import (
    drop_null_rows,
    alias_columns,
    quoted,
    require_columns,
)
from shelfcast.operators.quantiles import compute_quantiles
from shelfcast.operators.tasks import split_for_aggregation


def sort_key_sql(order: Sequence[str]) -> str:
    """Return a SQL expression that combines the `order` columns into a single sort key."""
    return f"({', '.join(map(quoted, order))})"


def latest_value(column: str, order: Sequence[str]) -> Column:
    """Aggregate function: return the last non-null value of `column` when sorted by `order`."""
    return expr(
        f"max_by({quoted(column)}, if({quoted(column)} IS NULL, NULL, {sort_key_sql(order)}))"
    )


def earliest_value(column: str, order: Sequence[str]) -> Column:
    """Aggregate function: return the first non-null value of `column` when sorted by `order`."""
    return expr(
        f"min_by({quoted(column)}, if({quoted(column)} IS NULL, NULL, {sort_key_sql(order)}))"
    )


AGGREGATION_RULES: dict[str, Callable[[str], Column]] = {
    "sum": total,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "count": count,
    "nunique": count_distinct,
    "std": stddev_samp,
    "var": var_samp,
}
ORDERED_AGGREGATION_RULES = {"first": earliest_value, "last": latest_value}

# The median is not a mergeable aggregate, so it is computed separately with `compute_quantiles`.
MEDIAN_RULE = "median"


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row of each group, including its null values. `aggregates` add or replace columns."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(value_cols), expr(sort_key_sql(order))).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *alias_columns(aggregates))
        .select(*keys, "_latest.*", *aggregates)
    )


def deduplicate_rows(
    df: DataFrame, order: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except `order` and `ignore`, keeping the first row and the row count as `copies`."""
    dedup_keys = [name for name in df.columns if name != order and name not in ignore]
    aggregates = {
        order: F.min(order),
        **{name: min_by(name, order) for name in ignore},
        "copies": count("*"),
    }
    parts = [
        part.groupBy(*dedup_keys).agg(*alias_columns(aggregates))
        for part in split_for_aggregation(df, dedup_keys)
    ]
    return reduce(DataFrame.union, parts).select(*df.columns, "copies")


def apply_rules(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, str],
    order: Sequence[str] = (),
    naming: str = "{column}",
) -> DataFrame:
    """Group by `keys` and aggregate each column by its named rule. Null keys and columns without a rule are dropped.

    'first' and 'last' sort by `order`. `naming` is the output name template, with `{column}` and `{rule}` placeholders.
    """
    require_columns(df, [*keys, *rules, *order])
    unknown_rules = sorted(
        set(rules.values())
        - {*AGGREGATION_RULES, *ORDERED_AGGREGATION_RULES, MEDIAN_RULE}
    )
    if unknown_rules:
        raise ValueError(
            f"Unknown rules {unknown_rules}; choose from {[*AGGREGATION_RULES, *ORDERED_AGGREGATION_RULES, MEDIAN_RULE]}"
        )
    if not order and set(rules.values()) & set(ORDERED_AGGREGATION_RULES):
        raise ValueError(
            "The rules 'first' and 'last' need an order, as stored rows have none"
        )

    valid_df = drop_null_rows(df, *keys)
    aggregates = {
        column: (
            AGGREGATION_RULES[rule](column)
            if rule in AGGREGATION_RULES
            else ORDERED_AGGREGATION_RULES[rule](column, order)
        )
        for column, rule in rules.items()
        if rule != MEDIAN_RULE
    }
    agg_df = (
        valid_df.groupBy(*keys).agg(*alias_columns(aggregates))
        if aggregates
        else valid_df.select(*keys).distinct()
    )
    for column in (column for column in rules if column not in aggregates):
        agg_df = agg_df.join(
            compute_quantiles(valid_df, keys, column, {column: 0.5}).select(
                *keys, column
            ),
            list(keys),
            "left",
        )
    output_names = [
        naming.format(column=column, rule=rule) for column, rule in rules.items()
    ]
    return agg_df.select(*keys, *rules).toDF(*keys, *output_names)
