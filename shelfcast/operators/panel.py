"""Resample irregular transactions into a regular panel with one row per series and period, without gaps.

Rows are first aggregated by series and period, so a window partition never holds more rows than the calendar has
periods, however many transactions a series has. Each aggregated row then becomes an *interval* that covers its own
period and the empty ones after it, through `until`. All filling is done on intervals and `explode_intervals` runs
last, so the dense panel, which is many times larger than the input, is never shuffled, sorted or joined.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnotnull,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.dates import parse_frequency
from shelfcast.functions.numeric import total
from shelfcast.operators.aggregation import apply_rules, latest_value
from shelfcast.operators.columns import (
    DATETIME_TYPES,
    BOOLEAN_TYPES,
    NUMERIC_TYPES,
    SERIES_KEY,
    STRING_TYPES,
    to_panel,
    get_columns_by_type,
    drop_null_rows,
    fill_nulls,
    quoted,
)
from shelfcast.operators.quantiles import mode_from_counts, compute_quantiles
from shelfcast.operators.tasks import split_for_aggregation
from shelfcast.sources.workspace import materialize

# Placeholders for strings and dates before a series' first value, and for strings that are null in the whole series.
MISSING_TEXT = "missing"
MISSING_DATE = date(1970, 1, 1)
UNKNOWN_TEXT = "unknown"


def aggregate_by_period(
    rows: DataFrame,
    series: str,
    day: str,
    *,
    sums: Sequence[str] = (),
    latest: Sequence[str] = (),
    order: Sequence[str] = (),
    frequency: str = "day",
) -> DataFrame:
    """Aggregate to one row per observed series and period, with the input row count in `entries`.

    `sums` columns are summed. `latest` columns take their last non-null value, ordered by `day` and then by `order`.
    """
    valid_rows = drop_null_rows(rows, series, day)
    # Latest values require a sort. Sorting before the shuffle pays off for long periods, but a day has few rows.
    is_daily = frequency == "day" and dict(rows.dtypes)[day] == "date"
    splits = (
        split_for_aggregation(valid_rows, [series, day])
        if latest and is_daily
        else [valid_rows]
    )
    return reduce(
        DataFrame.union,
        [
            _aggregate_periods(split, series, day, sums, latest, order, frequency)
            for split in splits
        ],
    )


def global_date_range(
    rows: DataFrame, series: str, day: str, frequency: str = "day"
) -> Column:
    """Return the `first` and `last` period across all series as a scalar subquery."""
    period_start = parse_frequency(frequency).start
    span = struct(
        period_start(F.min(day)).alias("first"), period_start(F.max(day)).alias("last")
    )
    return drop_null_rows(rows, series, day).agg(span).scalar()


def fill_missing_periods(
    observed: DataFrame,
    series: str,
    day: str,
    *,
    span: Column | None = None,
    zero: Sequence[str] = (),
    carry: Sequence[str] = (),
    frequency: str = "day",
) -> DataFrame:
    """Add the missing periods to a DataFrame that has at most one row per series and period.

    Each series covers `span` if given, otherwise its own first to last period. Missing values are set to 0 in the
    `zero` columns, forward-filled in the `carry` columns, and left null in all others.
    """
    intervals = _forward_fill_intervals(observed, series, day, span, carry, frequency)
    other_columns = [
        name for name in observed.columns if name not in (series, day, *zero, *carry)
    ]
    return explode_intervals(
        intervals, day, zero=zero, null=other_columns, frequency=frequency
    )


def build_filled_intervals(
    rows: DataFrame,
    series: str,
    day: str,
    target: str,
    *,
    order: Sequence[str],
    frequency: str = "day",
    known: DataFrame | None = None,
    fill_numbers: float | None = None,
) -> DataFrame:
    """Build the intervals of a gap-free panel of all columns except `order`, over the input's global date range.

    `entries` is the row count per period and `target` is summed. All other columns are forward-filled.
    Leading nulls become 'missing' for strings and 1970-01-01 for dates. For numeric and boolean columns they become
    the series' mode, weighted by number of periods, unless `fill_numbers` provides a constant.
    If `known`, a DataFrame of series IDs, is given, the panel has exactly those series, even ones without rows.
    """
    base_columns = [series, day, "entries", target]
    carry = [name for name in rows.columns if name not in (*base_columns, *order)]
    # A single shuffle by series serves both the aggregation and the window functions that follow it.
    input_splits = split_for_aggregation(drop_null_rows(rows, series, day), [series])
    splits = [
        _aggregate_periods(split, series, day, [target], carry, order, frequency)
        for split in input_splits
    ]
    aggregated = reduce(DataFrame.union, splits)
    span = global_date_range(rows, series, day, frequency)
    if known is not None:
        splits = [_align_to_known_series(aggregated, known, series, day, span)]
    numeric_columns = get_columns_by_type(
        aggregated, NUMERIC_TYPES + BOOLEAN_TYPES, without=base_columns
    )
    dtypes = dict(aggregated.dtypes)
    # Forward fill fully covers a series with no numeric nulls in the first period, so it needs no mode imputation.
    starts_complete = reduce(
        and_,
        (isnotnull(quoted(name)) for name in numeric_columns),
        col(day) == span["first"],
    )
    flagged_splits = [
        split.withColumn("_whole", when(starts_complete, True)) for split in splits
    ]
    ffill_columns = [*carry, "_whole"]
    intervals = reduce(
        DataFrame.union,
        [
            _forward_fill_intervals(split, series, day, span, ffill_columns, frequency)
            for split in flagged_splits
        ],
    )

    fill_values = dict.fromkeys(["entries", target], lit(0))
    fill_values |= dict.fromkeys(
        get_columns_by_type(aggregated, STRING_TYPES, without=base_columns),
        lit(MISSING_TEXT),
    )
    fill_values |= dict.fromkeys(
        get_columns_by_type(aggregated, DATETIME_TYPES, without=base_columns),
        lit(MISSING_DATE),
    )
    if fill_numbers is not None:
        fill_values |= {
            name: lit(fill_numbers).cast(dtypes[name]) for name in numeric_columns
        }
    elif numeric_columns:
        intervals = materialize(intervals)
        modes = materialize(
            _usual_values(
                intervals.filter("_whole IS NULL"),
                series,
                day,
                numeric_columns,
                frequency,
            )
        )
        # Only intervals with leading nulls need the join, so the others are not shuffled.
        is_complete = reduce(
            and_, (isnotnull(quoted(name)) for name in numeric_columns)
        )
        incomplete = intervals.filter(~is_complete).join(modes, series, "left")
        intervals = incomplete.unionByName(
            intervals.filter(is_complete), allowMissingColumns=True
        )
        fill_values |= {
            name: expr(f"CAST(_usual[{index}] AS {dtypes[name]})")
            for index, name in enumerate(numeric_columns)
        }
    return fill_nulls(intervals, fill_values).drop("_usual", "_whole")


def explode_intervals(
    stretches: DataFrame,
    day: str,
    *,
    zero: Sequence[str] = (),
    null: Sequence[str] = (),
    frequency: str = "day",
) -> DataFrame:
    """Explode intervals to one row per period. After the first, `zero` columns are 0, `null` ones null; others repeat."""

    def column_expr(name: str) -> str:
        first_period_only = f"if(_period = {quoted(day)}, {quoted(name)}, NULL)"
        if name in zero:
            return f"coalesce({first_period_only}, 0)"
        if name in null:
            return first_period_only
        return "_period" if name == day else quoted(name)

    dense = stretches.withColumn("_period", explode(_interval_periods(day, frequency)))
    return dense.selectExpr(
        [
            f"{column_expr(name)} AS {quoted(name)}"
            for name in stretches.columns
            if name != "until"
        ]
    )


def regularize(
    rows: DataFrame,
    series: str,
    day: str,
    target: str,
    *,
    frequency: str = "day",
    **options: Any,
) -> DataFrame:
    """Build a gap-free panel with one row per series and period. See `build_filled_intervals` for rules and options."""
    intervals = build_filled_intervals(
        rows, series, day, target, frequency=frequency, **options
    )
    return explode_intervals(
        intervals, day, zero=["entries", target], frequency=frequency
    )


def forecast_panel(
    rows: DataFrame,
    series: str,
    day: str,
    target: str,
    rules: Mapping[str, str] | None = None,
    frequency: str = "day",
) -> DataFrame:
    """Build gap-free forecasting input: (`unique_id`, `ds`, `y`) plus one column per aggregation rule.

    Rows are deduplicated on the selected columns. `y` is summed by default and is 0 in empty periods. The other
    columns are aggregated by their rule and forward-filled, with leading nulls set to 0, 'missing' or false.
    """
    rules = dict(rules or {})
    target_rule = rules.pop(target, "sum")
    panel = drop_null_rows(
        to_panel(rows, series, day, target, list(rules)), *SERIES_KEY
    )
    deduplicated = panel.distinct().withColumn(
        "ds", parse_frequency(frequency).start(col("ds"))
    )
    observed = apply_rules(deduplicated, SERIES_KEY, {"y": target_rule, **rules})
    span = global_date_range(panel, *SERIES_KEY, frequency)
    dense = fill_missing_periods(
        observed,
        *SERIES_KEY,
        span=span,
        zero=["y"],
        carry=list(rules),
        frequency=frequency,
    )
    return dense.fillna(0).fillna(MISSING_TEXT).fillna(False)


def split_at_cutoff(
    panel: DataFrame, day: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split a panel into rows before the cutoff and rows on or after it."""
    return panel.filter(col(day) < cutoff), panel.filter(col(day) >= cutoff)


def fill_both_ways(
    panel: DataFrame, series: str, day: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each series, then backfill leading nulls with its first non-null value."""
    window = Window.partitionBy(series).orderBy(day)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return panel.withColumns(
        {
            name: coalesce(
                last(name, True).over(running_window),
                first(name, True).over(full_window),
            )
            for name in columns
        }
    )


def fill_static_attributes(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute null static attributes: strings with 'unknown', numbers with the global median, or 0 if there is none."""
    attributes = panel.select(*columns)
    medians = {
        name: compute_quantiles(panel, [], name, {"median": 0.5})
        .select("median")
        .scalar()
        for name in get_columns_by_type(attributes, NUMERIC_TYPES)
    }
    filled = panel.withColumns(
        {name: coalesce(name, median, lit(0.0)) for name, median in medians.items()}
    )
    return fill_nulls(
        filled,
        dict.fromkeys(get_columns_by_type(attributes, STRING_TYPES), UNKNOWN_TEXT),
    )


def _aggregate_periods(
    rows: DataFrame,
    series: str,
    day: str,
    sums: Sequence[str],
    latest: Sequence[str],
    order: Sequence[str],
    frequency: str,
) -> DataFrame:
    is_daily = frequency == "day" and dict(rows.dtypes)[day] == "date"
    order_columns = order if order and is_daily else [day, *order]
    value_columns = [name for name in rows.columns if name in (*sums, *latest)]
    aggregates = [
        total(name) if name in sums else latest_value(name, order_columns)
        for name in value_columns
    ]
    period = parse_frequency(frequency).start(col(day))
    return (
        rows.groupBy(series, period)
        .agg(count("*"), *aggregates)
        .toDF(series, day, "entries", *value_columns)
    )


def _interval_periods(day: str, frequency: str) -> Column:
    return parse_frequency(frequency).starts(col(day), col("until"))


def _align_to_known_series(
    aggregated: DataFrame, known: DataFrame, series: str, day: str, span: Column
) -> DataFrame:
    """Keep only the known series, adding a null row in the first period for each one that has no data."""
    joined = (
        drop_null_rows(known, series)
        .select(series)
        .distinct()
        .join(aggregated, series, "left")
    )
    return drop_null_rows(joined.withColumn(day, coalesce(day, span["first"])), day)


def _forward_fill_intervals(
    observed: DataFrame,
    series: str,
    day: str,
    span: Column | None,
    carry: Sequence[str],
    frequency: str,
) -> DataFrame:
    """Forward-fill `carry` columns and add `until`. Prepend a null interval to series that start later than `span`."""
    window = Window.partitionBy(series).orderBy(day)
    over_clause = f"OVER (PARTITION BY {quoted(series)} ORDER BY {quoted(day)} ROWS UNBOUNDED PRECEDING)"
    ffill_exprs = {
        name: expr(f"last({quoted(name)}) IGNORE NULLS {over_clause}") for name in carry
    }
    previous_period = parse_frequency(frequency).previous(col(day))
    until = coalesce(
        lead(previous_period).over(window), day if span is None else span["last"]
    )
    if span is None:
        return observed.withColumns({**ffill_exprs, "until": until})

    starts_late = (row_number().over(window) == 1) & (col(day) > span["first"])
    flagged = observed.withColumns(
        {**ffill_exprs, "until": until, "_gap_start": when(starts_late, span["first"])}
    )
    with_gap_rows = flagged.selectExpr(
        "*",
        "explode(if(_gap_start IS NULL, array(false), array(true, false))) AS _is_gap",
    )
    gap_exprs = {series: quoted(series), day: "_gap_start", "until": "_gap_end"}
    output_columns = [*observed.columns, "until"]
    select_exprs = [
        f"if(_is_gap, {gap_exprs.get(name, 'NULL')}, {quoted(name)})"
        for name in output_columns
    ]
    return (
        with_gap_rows.withColumn("_gap_end", previous_period)
        .selectExpr(select_exprs)
        .toDF(*output_columns)
    )


def _usual_values(
    stretches: DataFrame, series: str, day: str, columns: Sequence[str], frequency: str
) -> DataFrame:
    """Compute each column's mode per series as the array `_usual`, weighting intervals by their number of periods."""
    period_count = size(_interval_periods(day, frequency)).alias("periods")
    values = posexplode(
        array([expr(f"double({quoted(name)})") for name in columns])
    ).alias("index", "value")
    return (
        stretches.select("*", period_count)
        .select(series, "periods", values)
        .groupBy(series, "index", "value")
        .agg(F.sum("periods").alias("periods"))
        .groupBy(series, "index")
        .agg(mode_from_counts("value", "periods").alias("value"))
        .groupBy(series)
        .agg(
            sort_array(collect_list(struct("index", "value")))["value"].alias("_usual")
        )
    )
