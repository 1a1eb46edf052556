WITH known AS (
    SELECT product_id, received_date, ds, y, stock_quantity,
           row_number() OVER (PARTITION BY product_id, received_date ORDER BY ds DESC) AS back
    FROM (SELECT DISTINCT product_id, received_date FROM inventory_log)
    JOIN demand_panel ON unique_id = product_id AND ds < received_date
), features AS (
    SELECT product_id, received_date, count(*) AS known_rows, max(ds) AS last_ds,
           max(y) FILTER (back = 1) AS y_lag1,
           max(stock_quantity) FILTER (back = 1) AS stock_lag1,
           max(stock_quantity) FILTER (back = 2) AS stock_lag2,
           max(stock_quantity) FILTER (back = 7) AS stock_lag7,
           avg(stock_quantity) AS stock_expanding_mean,
           if(count(stock_quantity) FILTER (back BETWEEN 7 AND 13) = 7,
              avg(stock_quantity) FILTER (back BETWEEN 7 AND 13), NULL) AS stock_rolling_mean
    FROM known GROUP BY ALL
)
SELECT * REPLACE (coalesce(known_rows, 0) AS known_rows)
FROM (SELECT entry_id, product_id, received_date FROM inventory_log)
LEFT JOIN features USING (product_id, received_date)
