WITH champions AS (
    SELECT unique_id, model AS best_model, list_position(['linear', 'ridge', 'rf', 'xgb'], model) AS place
    FROM (UNPIVOT backtest_forecasts ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    WHERE NOT isnan(p) AND NOT isnan(y)
    GROUP BY unique_id, model
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY sqrt(avg((p - y) ** 2)), place) = 1
), chosen AS (
    SELECT unique_id, ds, best_model, [linear, ridge, rf, xgb][place] AS yhat,
           [linear_lo_90, ridge_lo_90, rf_lo_90, xgb_lo_90][place] AS lo_90,
           [linear_hi_90, ridge_hi_90, rf_hi_90, xgb_hi_90][place] AS hi_90
    FROM model_forecasts JOIN champions USING (unique_id)
)
SELECT DISTINCT unique_id, ds, best_model, if(isnan(COLUMNS('yhat|_90')), NULL, COLUMNS('yhat|_90'))
FROM chosen
