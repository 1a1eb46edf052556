WITH pairs AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM model_forecasts) ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    JOIN demand_panel USING (unique_id, ds)
    WHERE NOT isnan(p) AND NOT isnan(y)
), series AS (
    SELECT unique_id, model, sqrt(avg((p - y) ** 2)) AS rmse,
           row_number() OVER (PARTITION BY unique_id ORDER BY rmse, model) = 1 AS won
    FROM pairs
    GROUP BY unique_id, model
), models AS (
    SELECT model, count(rmse) AS series_count, avg(rmse ORDER BY rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std,
           median(rmse) AS rmse_median, count(*) FILTER (won) AS series_won
    FROM (SELECT unnest(['linear', 'ridge', 'rf', 'xgb']) AS model) LEFT JOIN series USING (model)
    GROUP BY model
)
SELECT *, row_number() OVER (ORDER BY rmse_mean NULLS LAST, model)::INT AS place,
       place = 1 AND rmse_mean IS NOT NULL AS is_best
FROM models
