WITH pairs AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM model_forecasts) ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    JOIN demand_panel USING (unique_id, ds)
    WHERE NOT isnan(p) AND NOT isnan(y)
)
SELECT ds, model, count(*) AS pair_count, sqrt(avg((p - y) ** 2)) AS rmse, avg(abs(p - y)) AS mae, avg(p - y) AS bias
FROM pairs
GROUP BY ALL
