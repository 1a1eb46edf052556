WITH pairs AS (
    SELECT *
    FROM (UNPIVOT (SELECT DISTINCT * FROM model_forecasts) ON linear, ridge, rf, xgb INTO NAME model VALUE p)
    JOIN demand_panel USING (unique_id, ds)
    WHERE NOT isnan(p) AND NOT isnan(y)
), costs AS (
    SELECT category, model, count(*) AS pair_count, sum(greatest(p - y, 0)) AS over_units,
           sum(greatest(y - p, 0)) AS under_units, over_units + 3 * under_units AS cost,
           cost / pair_count AS cost_per_pair
    FROM pairs
    GROUP BY category, model
)
SELECT *, row_number() OVER (PARTITION BY category ORDER BY cost_per_pair, model) = 1 AS is_cheapest
FROM costs
