WITH predictions AS (
    UNPIVOT (SELECT DISTINCT unique_id, ds, linear, ridge, rf, xgb FROM model_forecasts)
    ON linear, ridge, rf, xgb INTO NAME model VALUE p
)
SELECT unique_id, model, count(y) AS pair_count, count(*) - count(y) AS unpaired_count,
       max(ds) FILTER (y IS NOT NULL) AS last_paired_ds,
       sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae
FROM predictions LEFT JOIN demand_panel USING (unique_id, ds)
WHERE NOT isnan(p)
GROUP BY unique_id, model
