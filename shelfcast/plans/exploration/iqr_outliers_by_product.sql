WITH quartiles AS (
    SELECT product_id, quantile_cont(sales_volume, 0.25) AS q1, quantile_cont(sales_volume, 0.75) AS q3
    FROM inventory_log
    GROUP BY ALL
)
SELECT entry_id, product_id, received_date, sales_volume,
       q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit,
       if(sales_volume < lower_limit, 'low', 'high') AS side
FROM inventory_log JOIN quartiles USING (product_id)
WHERE sales_volume NOT BETWEEN lower_limit AND upper_limit
