WITH supply AS (
    SELECT product_id, arg_max(stock_quantity, (received_date, entry_id)) AS stock_quantity,
           arg_max(moq, (received_date, entry_id)) AS moq,
           avg(delivery_lag) AS lag, var_samp(delivery_lag) AS lag_variance
    FROM inventory_log
    WHERE received_date < DATE '2025-05-10'
    GROUP BY ALL
), demand AS (
    SELECT unique_id AS product_id, avg(y) AS sales, var_samp(y) AS sales_variance
    FROM demand_panel
    WHERE ds < DATE '2025-05-10'
    GROUP BY ALL
), coming AS (
    SELECT unique_id AS product_id, sum(greatest(xgb, 0)) AS forecast_demand
    FROM (SELECT DISTINCT * FROM model_forecasts)
    WHERE ds BETWEEN DATE '2025-05-10' AND DATE '2025-05-16' AND NOT isnan(xgb)
    GROUP BY ALL
)
SELECT product_id, stock_quantity, moq, forecast_demand,
       1.64 * sqrt(greatest(lag * sales_variance + sales ** 2 * lag_variance, 0)) AS safety_stock,
       CASE WHEN forecast_demand + safety_stock - stock_quantity > 0
            THEN greatest(ceil(forecast_demand + safety_stock - stock_quantity), moq)
            ELSE 0 END::BIGINT AS order_quantity
FROM supply JOIN coming USING (product_id) LEFT JOIN demand USING (product_id)
WHERE stock_quantity IS NOT NULL
