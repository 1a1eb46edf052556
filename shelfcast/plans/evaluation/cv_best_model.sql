WITH errors AS (
    SELECT unique_id, model, nullif(p - y, 'NaN'::DOUBLE) AS error
    FROM backtest_forecasts UNPIVOT INCLUDE NULLS (p FOR model IN (linear, ridge, rf, xgb))
), scores AS (
    SELECT unique_id, model, unnest(['rmse', 'mae', 'cost']) AS metric,
           unnest([sqrt(avg(error ** 2)), avg(abs(error)), avg(if(error > 0, error, -3 * error))]) AS score
    FROM errors
    GROUP BY unique_id, model
)
SELECT unique_id, metric, max(score) FILTER (model = 'linear') AS linear, max(score) FILTER (model = 'ridge') AS ridge,
       max(score) FILTER (model = 'rf') AS rf, max(score) FILTER (model = 'xgb') AS xgb,
       first(model ORDER BY score, model) FILTER (score IS NOT NULL) AS best_model
FROM scores
GROUP BY ALL
