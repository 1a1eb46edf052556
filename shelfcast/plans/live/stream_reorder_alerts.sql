WITH readings AS (
    SELECT entry_id, product_id, received_date, stock_quantity, reorder_point,
           reorder_point - stock_quantity AS shortfall
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL AND shortfall IS NOT NULL
    QUALIFY received_date = max(received_date) OVER (PARTITION BY product_id ORDER BY entry_id)
)
SELECT *
FROM readings
QUALIFY shortfall >= 0 AND lag(shortfall, 1, -1) OVER (PARTITION BY product_id ORDER BY entry_id) < 0
