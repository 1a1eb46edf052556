WITH quartiles AS (
    SELECT *, quantile_cont(sales_volume, 0.25) OVER () AS q1, quantile_cont(sales_volume, 0.75) OVER () AS q3
    FROM inventory_log
)
SELECT entry_id, product_id, received_date, sales_volume,
       q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit
FROM quartiles
WHERE sales_volume NOT BETWEEN lower_limit AND upper_limit
