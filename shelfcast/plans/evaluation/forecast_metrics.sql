WITH matched AS (
    SELECT unique_id, y, if(isnan(COLUMNS('^(linear|ridge|rf|xgb)$')), NULL, COLUMNS('^(linear|ridge|rf|xgb)$'))
    FROM (SELECT DISTINCT * FROM model_forecasts) JOIN demand_panel USING (unique_id, ds)
    WHERE y IS NOT NULL
)
SELECT unique_id, 'rmse' AS metric, sqrt(avg((COLUMNS(* EXCLUDE (unique_id, y)) - y) ** 2))
FROM matched
GROUP BY unique_id
UNION ALL
SELECT unique_id, 'mae', avg(abs(COLUMNS(* EXCLUDE (unique_id, y)) - y)) FROM matched GROUP BY unique_id
UNION ALL
SELECT unique_id, 'smape',
       avg(abs(COLUMNS(* EXCLUDE (unique_id, y)) - y)
           / coalesce(nullif(abs(COLUMNS(* EXCLUDE (unique_id, y))) + abs(y), 0), 1))
FROM matched
GROUP BY unique_id
