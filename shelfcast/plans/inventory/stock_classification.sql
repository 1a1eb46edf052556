SELECT product_id, entry_id, received_date, category, stock_quantity, min_stock, max_stock,
       CASE WHEN stock_quantity < min_stock THEN 'Understock'
            WHEN stock_quantity > max_stock THEN 'Overstock'
            ELSE 'Safe' END AS stock_class,
       CASE WHEN stock_quantity < min_stock THEN min_stock - stock_quantity
            WHEN stock_quantity > max_stock THEN stock_quantity - max_stock
            ELSE 0 END AS units_off,
       stock_quantity <= reorder_point AS reorder_due
FROM inventory_log
WHERE COLUMNS(['product_id', 'received_date', 'stock_quantity', 'min_stock', 'max_stock']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_date DESC, entry_id DESC) = 1
