SELECT supplier_id, received_date,
       coalesce(sum(sales_volume), 0) AS sales_volume_sum,
       avg(stock_quantity) AS stock_quantity_mean,
       min(shelf_life_days) AS shelf_life_days_min,
       max(lead_time) AS lead_time_max,
       count(product_id) AS product_id_count,
       stddev_samp(delivery_lag) AS delivery_lag_std,
       median(inventory_turnover_rate) AS inventory_turnover_rate_median,
       arg_min(category, entry_id) AS category_first,
       arg_max(supplier_rating, entry_id) AS supplier_rating_last
FROM inventory_log
WHERE supplier_id IS NOT NULL AND received_date IS NOT NULL
GROUP BY ALL
