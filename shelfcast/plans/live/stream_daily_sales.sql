SELECT product_id, received_date, count(*) AS entries, coalesce(sum(sales_volume), 0) AS sales_volume,
       count(*) FILTER (loaded_at::DATE > received_date) AS late_entries
FROM inventory_log
WHERE product_id IS NOT NULL AND received_date IS NOT NULL
GROUP BY ALL
