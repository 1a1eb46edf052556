WITH pairs AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM model_forecasts) ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    JOIN demand_panel USING (unique_id, ds)
    WHERE NOT isnan(p) AND NOT isnan(y)
)
SELECT model, count(*) AS pair_count, sqrt(avg((p - y) ** 2)) AS rmse, avg(abs(p - y)) AS mae,
       100 * avg(2 * abs(p - y) / coalesce(nullif(abs(y) + abs(p), 0), 1)) AS safe_smape,
       sum(if(p > y, p - y, 3 * (y - p))) AS custom_cost
FROM pairs
GROUP BY model
