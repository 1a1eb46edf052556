SELECT supplier_id, count(*) AS deliveries, count(*) FILTER (variation > 0) AS early,
       count(*) FILTER (variation = 0) AS on_time, count(*) FILTER (variation < 0) AS late,
       avg(variation) AS mean_variation, stddev_samp(variation) AS std_variation, min(variation) AS worst_variation,
       arg_max(supplier_rating, entry_id) AS supplier_rating
FROM (SELECT *, lead_time - delivery_lag AS variation FROM inventory_log)
WHERE supplier_id IS NOT NULL AND variation IS NOT NULL
GROUP BY ALL
