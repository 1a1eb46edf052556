WITH errors AS (
    SELECT unique_id, ds, cutoff, last_cutoff, unnest([1, 2, 3, 4]) AS place,
           unnest(['linear', 'ridge', 'rf', 'xgb']) AS model,
           nullif(unnest([linear, ridge, rf, xgb]) - y, 'NaN'::DOUBLE) AS miss
    FROM (SELECT *, max(cutoff) OVER (PARTITION BY unique_id) AS last_cutoff FROM backtest_forecasts)
), known AS (
    SELECT * FROM errors WHERE cutoff < last_cutoff AND ds <= last_cutoff
), scaled AS (
    SELECT unique_id, place, mae / (
        SELECT nullif(avg(abs(today.y - earlier.y)), 0)
        FROM demand_panel today
        JOIN demand_panel earlier ON earlier.unique_id = today.unique_id AND earlier.ds = today.ds - 7
        WHERE today.unique_id = windows.unique_id AND today.ds <= windows.cutoff
    ) AS mase
    FROM (SELECT unique_id, cutoff, place, avg(abs(miss)) AS mae FROM known GROUP BY ALL) windows
), scores AS (
    SELECT 'by_rmse' AS candidate, unique_id, place, sqrt(avg(miss * miss)) AS score FROM known GROUP BY ALL
    UNION ALL
    SELECT 'by_mase', unique_id, place, avg(mase) FROM scaled GROUP BY ALL
), choices AS (
    SELECT candidate, unique_id, min(place) AS place
    FROM (SELECT * FROM scores QUALIFY score <= min(score) OVER (PARTITION BY candidate, unique_id) * (1 + 1e-9))
    GROUP BY ALL
), held_out AS (
    SELECT model AS candidate, false AS is_rule, unique_id, ds, miss FROM errors WHERE cutoff = last_cutoff
    UNION ALL
    SELECT candidate, true, unique_id, ds, miss FROM errors JOIN choices USING (unique_id, place)
    WHERE cutoff = last_cutoff
), figures AS (
    SELECT candidate, is_rule, count(*) AS pair_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM (SELECT * FROM held_out QUALIFY count(miss) OVER (PARTITION BY unique_id, ds) = 6)
    GROUP BY ALL
)
SELECT *, mae / (SELECT nullif(min(mae), 0) FROM figures WHERE NOT is_rule) AS relative_mae FROM figures
