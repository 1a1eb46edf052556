WITH pairs AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM model_forecasts) ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    JOIN demand_panel USING (unique_id, ds)
    WHERE NOT isnan(p) AND NOT isnan(y)
), series AS (
    SELECT unique_id, model, sqrt(avg((p - y) ** 2)) AS rmse, avg(abs(p - y)) AS mae,
           avg(if(p = 0 AND y = 0, 0, abs(p - y) / (abs(y) + abs(p)))) AS smape
    FROM pairs
    GROUP BY ALL
), figures AS (
    SELECT model, metric, unnest(['mean', 'std', 'median']) AS statistic,
           unnest([avg(value ORDER BY value), stddev_samp(value), median(value)]) AS metric_value
    FROM (UNPIVOT series ON rmse, mae, smape INTO NAME metric VALUE value)
    GROUP BY model, metric
), best AS (
    SELECT min(metric_value) AS error, first(model ORDER BY metric_value, model) AS model
    FROM figures
    WHERE metric = 'rmse' AND statistic = 'mean'
)
SELECT concat_ws('_', model, metric, statistic, 'agg') AS log_key, 'metric' AS kind, metric_value, NULL AS tag_value
FROM figures
UNION ALL
SELECT 'Final_Best_RMSE_Mean_Agg', 'metric', coalesce(error, 99999), NULL FROM best
UNION ALL
SELECT 'Best_Model_Selected', 'tag', NULL, coalesce(model, 'FAIL_NO_VALID_MODEL') FROM best
