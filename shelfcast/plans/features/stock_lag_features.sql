SELECT unique_id, ds, y,
       lag(stock_quantity, 1) OVER series AS stock_quantity_lag1,
       lag(stock_quantity, 2) OVER series AS stock_quantity_lag2,
       lag(stock_quantity, 7) OVER series AS stock_quantity_lag7,
       avg(stock_quantity) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS stock_quantity_expanding_mean_lag1,
       CASE WHEN count(stock_quantity) OVER (series ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) = 7
            THEN avg(stock_quantity) OVER (series ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)
       END AS stock_quantity_rolling_mean_lag7_window_size7
FROM demand_panel
WINDOW series AS (PARTITION BY unique_id ORDER BY ds)
