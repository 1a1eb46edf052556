WITH history AS (
    SELECT unique_id, ds, stock_quantity AS stock, false AS added FROM demand_panel WHERE ds < DATE '2025-05-10'
), future AS (
    SELECT unique_id, ds,
           coalesce(last_value(stock_quantity IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds),
                    last_value(stock_quantity IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds DESC)) AS stock,
           true AS added
    FROM (SELECT unique_id, max(ds) + unnest(generate_series(1, 7))::INT AS ds FROM history GROUP BY unique_id)
    LEFT JOIN demand_panel USING (unique_id, ds)
)
SELECT unique_id, ds,
       lag(stock, 1) OVER series AS stock_quantity_lag1,
       lag(stock, 2) OVER series AS stock_quantity_lag2,
       lag(stock, 7) OVER series AS stock_quantity_lag7,
       avg(stock) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stock_quantity_expanding_mean_lag1,
       CASE WHEN count(stock) OVER (series ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) = 7
            THEN avg(stock) OVER (series ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
       END AS stock_quantity_rolling_mean_lag7_window_size7
FROM (FROM history UNION ALL FROM future)
WINDOW series AS (PARTITION BY unique_id ORDER BY ds)
QUALIFY added
