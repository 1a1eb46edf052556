WITH pairs AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM model_forecasts) ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    JOIN demand_panel USING (unique_id, ds)
    WHERE NOT isnan(p) AND NOT isnan(y)
), live AS (
    SELECT unique_id, model, date_trunc('week', ds)::DATE AS week_start, count(*) AS pair_count,
           avg(abs(p - y)) AS live_mae, avg(p - y) AS bias
    FROM pairs
    GROUP BY ALL
), expected AS (
    SELECT unique_id, model, avg(abs(p - y)) AS backtest_mae
    FROM (UNPIVOT backtest_forecasts ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    WHERE NOT isnan(p) AND NOT isnan(y)
    GROUP BY ALL
)
SELECT *, if(backtest_mae IS NULL, NULL, pair_count >= 3 AND live_mae > 2 * backtest_mae) AS drifted
FROM live LEFT JOIN expected USING (unique_id, model)
