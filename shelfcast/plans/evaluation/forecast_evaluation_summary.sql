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
)
SELECT *, avg(COLUMNS('^(rmse|mae|smape)$')) OVER same_model AS '\1_mean_agg',
       stddev_samp(COLUMNS('^(rmse|mae|smape)$')) OVER same_model AS '\1_std_agg',
       median(COLUMNS('^(rmse|mae|smape)$')) OVER same_model AS '\1_median_agg'
FROM series
WINDOW same_model AS (PARTITION BY model)
