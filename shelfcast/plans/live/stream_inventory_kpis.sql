SELECT loaded_at::DATE AS load_day, category, count(*) AS entries, coalesce(sum(sales_volume), 0) AS sales_volume,
       count(*) FILTER (stock_quantity <= 0) / nullif(count(stock_quantity), 0) AS stockout_rate,
       sum(greatest(stock_quantity - max_stock, 0)) AS overstock_cost
FROM inventory_log
WHERE loaded_at::DATE + INTERVAL 48 HOUR <= (SELECT max(loaded_at) FROM inventory_log)
GROUP BY ALL
