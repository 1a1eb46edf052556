WITH closing AS (
    SELECT *
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL AND stock_quantity IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY product_id, received_date)
), monthly AS (
    SELECT date_trunc('month', received_date)::DATE AS month_start, category, count(*) AS product_days,
           count(*) FILTER (stock_quantity <= 0) / count(*) AS stockout_rate,
           sum(greatest(stock_quantity - max_stock, 0)) AS overstock_cost
    FROM closing
    GROUP BY ALL
)
SELECT now.*, now.stockout_rate / nullif(earlier.stockout_rate, 0) AS stockout_ratio_6m,
       now.overstock_cost / nullif(earlier.overstock_cost, 0) AS overstock_ratio_6m
FROM monthly AS now
LEFT JOIN monthly AS earlier
       ON earlier.category IS NOT DISTINCT FROM now.category
      AND earlier.month_start = now.month_start - INTERVAL 6 MONTH
