WITH merged AS (
    SELECT product_id, received_date, count(*) AS entries, sum(sales_volume) AS sales,
           arg_max(supplier_id, entry_id) AS supplier_id
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date >= DATE '2025-05-10'
    GROUP BY ALL
), grid AS (
    SELECT product_id,
           unnest((SELECT generate_series(min(received_date), max(received_date), INTERVAL 1 DAY) FROM merged))::DATE
               AS received_date
    FROM (SELECT DISTINCT product_id FROM inventory_log WHERE received_date < DATE '2025-05-10')
    WHERE product_id IS NOT NULL
)
SELECT product_id, received_date, coalesce(entries, 0) AS entries, coalesce(sales, 0) AS sales_volume,
       coalesce(last_value(supplier_id IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY received_date), 'missing')
           AS supplier_id
FROM grid LEFT JOIN merged USING (product_id, received_date)
