SELECT product_id, received_date, count(*) AS entries, coalesce(sum(sales_volume), 0) AS sales_volume,
       arg_max(COLUMNS(* EXCLUDE (entry_id, loaded_at, product_id, received_date, sales_volume)), entry_id)
FROM inventory_log
WHERE product_id IS NOT NULL AND received_date IS NOT NULL
GROUP BY product_id, received_date
