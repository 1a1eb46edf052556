WITH training AS (
    SELECT stock_quantity AS stock, delivery_lag::DOUBLE AS lag
    FROM inventory_log
    WHERE received_date < DATE '2025-05-10'
)
SELECT entry_id,
       coalesce(stock_quantity, 0) AS stock_quantity_constant,
       coalesce(stock_quantity, (SELECT avg(stock) FROM training)) AS stock_quantity_mean,
       coalesce(stock_quantity, (SELECT median(stock) FROM training)) AS stock_quantity_median,
       coalesce(stock_quantity, (SELECT stock FROM training GROUP BY stock ORDER BY count(stock) DESC, stock LIMIT 1))
           AS stock_quantity_mode,
       coalesce(delivery_lag::DOUBLE, 0) AS delivery_lag_constant,
       coalesce(delivery_lag, (SELECT avg(lag) FROM training)) AS delivery_lag_mean,
       coalesce(delivery_lag, (SELECT median(lag) FROM training)) AS delivery_lag_median,
       coalesce(delivery_lag, (SELECT lag FROM training GROUP BY lag ORDER BY count(lag) DESC, lag LIMIT 1))
           AS delivery_lag_mode
FROM inventory_log
