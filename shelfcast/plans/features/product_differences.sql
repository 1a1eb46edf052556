SELECT entry_id, product_id, received_date,
       coalesce(delivery_lag::BIGINT - lag(delivery_lag) OVER loaded, 0) AS delivery_lag_diff,
       coalesce(stock_quantity - lag(stock_quantity) OVER loaded, 0) AS stock_quantity_diff
FROM inventory_log
WHERE product_id IS NOT NULL
WINDOW loaded AS (PARTITION BY product_id ORDER BY entry_id)
