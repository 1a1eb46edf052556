WITH errors AS (
    SELECT unique_id, cutoff,
           avg(abs(linear - y)) FILTER (NOT isnan(linear - y)) AS linear,
           avg(abs(ridge - y)) FILTER (NOT isnan(ridge - y)) AS ridge,
           avg(abs(rf - y)) FILTER (NOT isnan(rf - y)) AS rf,
           avg(abs(xgb - y)) FILTER (NOT isnan(xgb - y)) AS xgb
    FROM backtest_forecasts GROUP BY ALL
), scaled AS (
    SELECT *, (
        SELECT nullif(avg(abs(today.y - earlier.y)), 0)
        FROM demand_panel today
        JOIN demand_panel earlier ON earlier.unique_id = today.unique_id AND earlier.ds = today.ds - 7
        WHERE today.unique_id = errors.unique_id AND today.ds <= errors.cutoff
    ) AS scale
    FROM errors
), scores AS (
    SELECT unique_id, count(scale) AS scaled_cutoffs, avg(linear / scale) AS linear, avg(ridge / scale) AS ridge,
           avg(rf / scale) AS rf, avg(xgb / scale) AS xgb
    FROM scaled GROUP BY ALL
)
SELECT * EXCLUDE (bar),
       CASE WHEN linear <= bar THEN 'linear' WHEN ridge <= bar THEN 'ridge' WHEN rf <= bar THEN 'rf'
            WHEN xgb <= bar THEN 'xgb' END AS best_model
FROM (SELECT *, least(linear, ridge, rf, xgb) * (1 + 1e-9) AS bar FROM scores)
