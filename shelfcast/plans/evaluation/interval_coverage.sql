WITH weeks AS (
    SELECT *, (1 + (ds - min(ds) OVER (PARTITION BY unique_id)) // 7)::INT AS horizon_week
    FROM (SELECT DISTINCT * FROM model_forecasts)
), intervals AS (
    SELECT horizon_week, y, unnest(['linear', 'ridge', 'rf', 'xgb']) AS model,
           unnest([linear_lo_90, ridge_lo_90, rf_lo_90, xgb_lo_90]) AS low,
           unnest([linear_hi_90, ridge_hi_90, rf_hi_90, xgb_hi_90]) AS high
    FROM weeks JOIN demand_panel USING (unique_id, ds)
)
SELECT model, horizon_week, count(*) AS pair_count, count(*) FILTER (y < low) AS below,
       count(*) FILTER (y >= low AND y > high) AS above, (pair_count - below - above) / pair_count AS coverage,
       avg(high - low) AS mean_width
FROM intervals
WHERE NOT isnan(y) AND NOT isnan(low) AND NOT isnan(high)
GROUP BY model, horizon_week
