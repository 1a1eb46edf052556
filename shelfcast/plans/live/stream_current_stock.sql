SELECT product_id, entry_id, received_date, stock_quantity, reorder_point, supplier_id,
       count(*) OVER (PARTITION BY product_id) AS entries
FROM inventory_log
WHERE product_id IS NOT NULL AND received_date IS NOT NULL AND stock_quantity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_date DESC, entry_id DESC) = 1
