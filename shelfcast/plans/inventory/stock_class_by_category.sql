WITH current AS (
    SELECT category, greatest(min_stock - stock_quantity, 0) AS missing,
           if(stock_quantity < min_stock, 0, greatest(stock_quantity - max_stock, 0)) AS surplus
    FROM inventory_log
    WHERE COLUMNS(['product_id', 'received_date', 'stock_quantity', 'min_stock', 'max_stock']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_date DESC, entry_id DESC) = 1
)
SELECT category, count(*) FILTER (surplus > 0) AS overstock_products,
       count(*) FILTER (missing > 0) AS understock_products, count(*) FILTER (surplus + missing = 0) AS safe_products,
       sum(surplus) AS surplus_units, sum(missing) AS missing_units
FROM current
GROUP BY category
