SELECT product_id, received_date, count(*) AS entries, coalesce(sum(sales_volume), 0) AS sales_volume,
       arg_max(stock_quantity, entry_id) AS stock_quantity,
       count(DISTINCT date_trunc('quarter', loaded_at)) AS load_count, max(loaded_at) AS last_loaded_at
FROM inventory_log
WHERE product_id IS NOT NULL AND received_date IS NOT NULL
GROUP BY ALL
