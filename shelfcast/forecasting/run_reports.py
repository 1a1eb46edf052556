"""Reports for an evaluated run: the per-series summary and the metric log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit, struct

from shelfcast.functions.metrics import ACCURACY_METRICS
from shelfcast.operators.columns import stack_rows
from shelfcast.operators.evaluation import scores_by_model

AGGREGATE_METRIC_COLUMNS = [
    f"{metric}_{statistic}_agg"
    for statistic in ("mean", "std", "median")
    for metric in ACCURACY_METRICS
]

# Log keys for the best model and its error, with fallback values for when no model could be scored.
BEST_MODEL_KEY = "Best_Model_Selected"
NO_BEST_MODEL = "FAIL_NO_VALID_MODEL"
BEST_ERROR_KEY = "Final_Best_RMSE_Mean_Agg"
NO_BEST_ERROR = 99999.0


def build_summary_rows(scores_df: DataFrame, model_stats_df: DataFrame) -> DataFrame:
    """Join the metrics per series and model with the aggregate statistics over all series (one row per model)."""
    summary_df = scores_by_model(scores_df).join(broadcast(model_stats_df), "model")
    return summary_df.select(
        "unique_id", "model", *ACCURACY_METRICS, *AGGREGATE_METRIC_COLUMNS
    )


def build_metric_rows(model_stats_df: DataFrame, run_id: str) -> DataFrame:
    """Build metric log rows for each scored model's statistics and for the model with the lowest mean RMSE."""
    scored_df = model_stats_df.filter(col("series_count") > 0)
    metrics_df = scored_df.unpivot(
        "model", AGGREGATE_METRIC_COLUMNS, "figure", "metric_value"
    ).select(
        concat_ws("_", "model", "figure").alias("log_key"),
        lit("metric").alias("kind"),
        "metric_value",
    )
    best_rmse = coalesce("best.rmse_mean_agg", lit(NO_BEST_ERROR))
    best_model = coalesce("best.model", lit(NO_BEST_MODEL))
    best_model_df = scored_df.agg(
        F.min(struct("rmse_mean_agg", "model")).alias("best")
    ).select(
        stack_rows(
            [
                {
                    "log_key": BEST_ERROR_KEY,
                    "kind": "metric",
                    "metric_value": best_rmse,
                    "tag_value": None,
                },
                {
                    "log_key": BEST_MODEL_KEY,
                    "kind": "tag",
                    "metric_value": None,
                    "tag_value": best_model,
                },
            ]
        )
    )
    return metrics_df.unionByName(best_model_df, allowMissingColumns=True).withColumn(
        "run_id", lit(run_id)
    )
