"""Scoring forecasts and choosing between models.

Forecasts come with one column per model, and are aggregated in that shape: it shuffles each row once, and
models that agree get exactly the same sums, so ties are settled by rule and not by rounding. `score` leaves one
struct of metrics per model, which `by_model` and `by_metric` lay out as rows. NaN counts as missing throughout.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    floor,
    inline,
    isnan,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.functions import metrics
from shelfcast.functions.dates import week_start
from shelfcast.functions.metrics import ACCURACY_METRICS, Metric
from shelfcast.functions.numeric import look_up, argmin_name, nan_to_null
from shelfcast.operators.columns import (
    PANEL_COLUMNS,
    SERIES_KEY,
    get_columns_by_type,
    drop_null_rows,
    alias_columns,
    stack_rows,
)
from shelfcast.operators.quantiles import compute_quantiles

BOUND_COLUMN_PATTERN = re.compile(r".+[_-](lo|hi)[_-]\d+")

# A week drifts when it has this many pairs and its error is more than this multiple of the backtest's.
DRIFT_MIN_PAIRS = 3
DRIFT_FACTOR = 2.0


def get_model_columns(forecasts: DataFrame) -> list[str]:
    """The columns that hold predictions: all but the keys, the cutoff, the actual and interval bounds."""
    others = {*PANEL_COLUMNS, "cutoff"}
    return [
        name
        for name in forecasts.columns
        if name not in others and not BOUND_COLUMN_PATTERN.fullmatch(name)
    ]


def get_interval_bound(
    forecasts: DataFrame, model: str, side: str, level: int
) -> Column:
    """A model's 'lo' or 'hi' bound, from `<model>_lo_90` or `<model>-lo-90`; null if it was not delivered."""
    spellings = [separator.join([model, side, str(level)]) for separator in "_-"]
    present = [
        nan_to_null(col(name)) for name in spellings if name in forecasts.columns
    ]
    return present[0] if present else lit(None).cast("double")


def join_actuals(
    forecasts: DataFrame, actuals: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """The forecast rows, each once, that have a known actual `y`. A `y` sent with the forecasts is discarded."""
    known = actuals.select(*PANEL_COLUMNS, *attributes).filter(
        col("y").isNotNull() & ~isnan("y")
    )
    # Removing repeats has already shuffled the forecasts by key. Without the hint, a well-compressed panel of
    # millions of rows looks small enough to broadcast.
    return (
        forecasts.drop("y")
        .dropDuplicates(SERIES_KEY)
        .join(known.hint("merge"), SERIES_KEY)
    )


def score(
    pairs: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    measures: Mapping[str, Metric] = ACCURACY_METRICS,
) -> DataFrame:
    """One row per group, and for each model a struct of its `pair_count` and its metrics against `y`.

    A metric sees both its columns as null wherever one of them is missing.
    """

    def figures(model: str) -> Column:
        actual = nan_to_null(col("y"))
        predicted = nan_to_null(col(model))
        pair = when(predicted.isNotNull(), actual), when(actual.isNotNull(), predicted)
        chosen = {"pair_count": metrics.pair_count, **measures}
        return struct(
            [measure(*pair).alias(name) for name, measure in chosen.items()]
        ).alias(model)

    return pairs.groupBy(*keys).agg(*map(figures, models))


def scores_by_model(scores: DataFrame) -> DataFrame:
    """Lay out the result of `score` as one row per group and `model` with pairs, and a column per metric."""
    keys, models, _ = _layout(scores)
    rows = scores.select(
        *keys, stack_rows({"model": model, "figures": col(model)} for model in models)
    )
    return rows.select(*keys, "model", "figures.*").filter(col("pair_count") > 0)


def scores_by_metric(scores: DataFrame) -> DataFrame:
    """Lay out the result of `score` as one row per group and `metric`, and a column per model."""
    keys, models, measures = _layout(scores)

    def figure(model: str, measure: str) -> Column:
        return when(col(model)["pair_count"] > 0, col(model)[measure].cast("double"))

    rows = [
        {"metric": measure, **{model: figure(model, measure) for model in models}}
        for measure in measures
    ]
    return scores.select(*keys, stack_rows(rows))


def summarize_model_scores(scores: DataFrame) -> DataFrame:
    """From scores per series: a row for every model with `<metric>_<mean|std|median>_agg` over its series.

    `series_count` counts those series, and `series_won` the ones in which its first metric is the lowest.
    """
    _, models, measures = _layout(scores)
    winner = argmin_name({model: col(model)[measures[0]] for model in models})

    def statistics(model: str) -> Column:
        figures = {
            "model": lit(model),
            "series_count": count_if(col(model)["pair_count"] > 0),
            "series_won": count_if(col("_winner") == model),
            **{f"{measure}_mean_agg": avg(col(model)[measure]) for measure in measures},
            **{
                f"{measure}_std_agg": stddev_samp(col(model)[measure])
                for measure in measures
            },
        }
        return struct(alias_columns(figures))

    overall = scores.withColumn("_winner", winner).agg(
        array([*map(statistics, models)]).alias("models")
    )
    values = scores_by_model(scores).unpivot("model", measures, "metric", "value")
    medians = (
        compute_quantiles(values, ["model", "metric"], "value", {"median": 0.5})
        .groupBy("model")
        .pivot("metric", measures)
        .max("median")
        .toDF("model", *[f"{measure}_median_agg" for measure in measures])
    )
    return overall.select(inline("models")).join(broadcast(medians), "model", "left")


def build_leaderboard(pairs: DataFrame, models: Sequence[str]) -> DataFrame:
    """The models ranked by their mean RMSE over all series, ties in alphabetical order."""
    statistics = summarize_model_scores(
        score(pairs, ["unique_id"], models, {"rmse": metrics.rmse})
    )
    figures = [
        col(f"rmse_{name}_agg").alias(f"rmse_{name}")
        for name in ("mean", "std", "median")
    ]
    return (
        statistics.select("model", "series_count", *figures, "series_won")
        .withColumn(
            "place",
            row_number().over(Window.orderBy(asc_nulls_last("rmse_mean"), "model")),
        )
        .withColumn("is_best", (col("place") == 1) & col("rmse_mean").isNotNull())
    )


def compare_model_costs(
    pairs: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """What each model's errors cost per group; `is_cheapest` marks the lowest cost per pair, the earlier on a tie."""
    measures = {
        "over_units": metrics.over_units,
        "under_units": metrics.under_units,
        "cost": metrics.inventory_cost,
        "cost_per_pair": metrics.mean_inventory_cost,
    }
    cheapest = argmin_name({model: col(model)["cost_per_pair"] for model in models})
    costs = scores_by_model(
        score(pairs, keys, models, measures).withColumn("_cheapest", cheapest)
    )
    return costs.withColumn("is_cheapest", col("model") == col("_cheapest")).drop(
        "_cheapest"
    )


def select_best_cv_models(
    backtest: DataFrame, measures: Mapping[str, Metric]
) -> DataFrame:
    """Per series and metric, every model's score over all cutoffs and the `best_model`, the earlier on a tie."""
    models = get_model_columns(backtest)
    table = scores_by_metric(score(backtest, ["unique_id"], models, measures))
    return table.withColumn(
        "best_model", argmin_name({model: col(model) for model in models})
    )


def select_best_forecasts(
    forecasts: DataFrame,
    winners: DataFrame,
    level: int = 90,
    default: str | None = None,
) -> DataFrame:
    """The prediction and bounds of each series' `best_model`. Series without one take the `default` or are left out."""
    models = get_model_columns(forecasts)
    best = col("best_model")
    chosen = {
        "yhat": look_up(best, {model: nan_to_null(col(model)) for model in models})
    }
    for side in ("lo", "hi"):
        chosen[f"{side}_{level}"] = look_up(
            best,
            {
                model: get_interval_bound(forecasts, model, side, level)
                for model in models
            },
        )
    matched = forecasts.dropDuplicates(SERIES_KEY).join(
        winners.select("unique_id", "best_model"), "unique_id", "left"
    )
    decided = (
        matched.fillna(default, ["best_model"])
        if default
        else drop_null_rows(matched, "best_model")
    )
    return decided.select(*SERIES_KEY, best, *alias_columns(chosen))


def compute_weekly_coverage(
    forecasts: DataFrame, actuals: DataFrame, level: int = 90
) -> DataFrame:
    """How often actuals fall below, within and above each model's interval, by week of each series' horizon."""
    week = (
        floor(
            datediff("ds", F.min("ds").over(Window.partitionBy("unique_id"))) / 7
        ).cast("int")
        + 1
    )
    pairs = join_actuals(
        forecasts.dropDuplicates(SERIES_KEY).withColumn("horizon_week", week), actuals
    )
    intervals = stack_rows(
        {
            "model": model,
            "lo": get_interval_bound(forecasts, model, "lo", level),
            "hi": get_interval_bound(forecasts, model, "hi", level),
        }
        for model in get_model_columns(forecasts)
    )
    y = col("y")
    low = col("lo")
    high = col("hi")
    return (
        drop_null_rows(pairs.select("horizon_week", y, intervals), "lo", "hi")
        .groupBy("model", "horizon_week")
        .agg(
            count("*").alias("pair_count"),
            count_if(y < low).alias("below"),
            count_if((y >= low) & (y > high)).alias("above"),
            avg(y.between(low, high).cast("int")).alias("coverage"),
            avg(high - low).alias("mean_width"),
        )
    )


def detect_weekly_drift(
    pairs: DataFrame,
    backtest: DataFrame,
    models: Sequence[str],
    factor: float = DRIFT_FACTOR,
    min_pairs: int = DRIFT_MIN_PAIRS,
) -> DataFrame:
    """Each series' live error per model and week, and whether it has `drifted` from its cross-validation error."""
    weeks = pairs.withColumn("week_start", week_start(col("ds")))
    live = scores_by_model(
        score(
            weeks,
            ["unique_id", "week_start"],
            models,
            {"live_mae": metrics.mae, "bias": metrics.bias},
        )
    )
    expected = scores_by_model(
        score(backtest, ["unique_id"], models, {"backtest_mae": metrics.mae})
    ).drop("pair_count")
    usual = col("backtest_mae")
    drifted = when(
        usual.isNotNull(),
        (col("pair_count") >= min_pairs) & (col("live_mae") > factor * usual),
    )
    return live.join(expected, ["unique_id", "model"], "left").select(
        "unique_id",
        "model",
        "week_start",
        "pair_count",
        "live_mae",
        "bias",
        usual,
        drifted.alias("drifted"),
    )


def _layout(scores: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """The group columns, the models and the metrics in a result of `score`."""
    models = get_columns_by_type(scores, (StructType,))
    measures = [
        name for name in scores.schema[models[0]].dataType.names if name != "pair_count"
    ]
    return [name for name in scores.columns if name not in models], models, measures
