WITH cells AS (
    SELECT unique_id, ds, unnest(['y', 'stock_quantity']) AS measure, unnest([y, stock_quantity]) AS value
    FROM demand_panel
), pairs AS (
    SELECT now.unique_id, now.measure, lag_days, if(earlier.value IS NULL, NULL, now.value) AS later,
           if(now.value IS NULL, NULL, earlier.value) AS before
    FROM (SELECT *, unnest([1, 7]) AS lag_days FROM cells) AS now
    LEFT JOIN cells AS earlier
           ON earlier.unique_id = now.unique_id AND earlier.measure = now.measure AND earlier.ds = now.ds - lag_days
)
SELECT unique_id, measure, lag_days, count(later) AS pair_count,
       if(count(DISTINCT later) > 1 AND count(DISTINCT before) > 1, corr(later, before), NULL) AS r
FROM pairs
GROUP BY ALL
