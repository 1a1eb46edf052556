WITH classified AS (
    SELECT category, sub_category, inventory_turnover_rate AS turnover,
           CASE WHEN stock_quantity IS NULL OR min_stock IS NULL OR max_stock IS NULL THEN NULL
                WHEN stock_quantity < min_stock THEN 'under'
                WHEN stock_quantity > max_stock THEN 'over'
                ELSE 'safe' END AS class,
           count(sub_category) OVER (PARTITION BY category, sub_category) AS in_category,
           count(sub_category) OVER (PARTITION BY sub_category) AS in_all
    FROM inventory_log
)
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(*) AS entries,
       count(*) FILTER (class = 'over') AS overstock, count(*) FILTER (class = 'under') AS understock,
       count(*) FILTER (class = 'safe') AS safe, count(*) FILTER (class IS NULL) AS unclassified,
       overstock / nullif(count(class), 0) AS overstock_share,
       avg(turnover) AS turnover_mean, median(turnover) AS turnover_median,
       if(grouping(category) = 1, first(sub_category ORDER BY in_all DESC, sub_category),
          first(sub_category ORDER BY in_category DESC, sub_category)) AS top_sub_category
FROM classified
GROUP BY ROLLUP (category)
