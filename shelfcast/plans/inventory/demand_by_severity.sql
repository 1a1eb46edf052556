SELECT weather_severity, sales_demand, count(*) AS entries, coalesce(sum(sales_volume), 0) AS sales_volume,
       count(*) / sum(count(*)) OVER (PARTITION BY weather_severity) AS share_of_severity,
       rank() OVER (PARTITION BY sales_demand ORDER BY count(*) DESC) = 1 AS is_top_severity
FROM inventory_log
GROUP BY weather_severity, sales_demand
