WITH products AS (
    SELECT product_id, arg_max(category, entry_id) AS category,
           coalesce(sum(round_even(sales_volume * 1000, 0)), 0) AS units
    FROM inventory_log WHERE product_id IS NOT NULL GROUP BY product_id
), covered AS (
    SELECT *,
           coalesce(sum(units) OVER (ORDER BY units DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               / sum(greatest(units, 0)) OVER () AS of_all,
           coalesce(sum(units) OVER (
               PARTITION BY category ORDER BY units DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) / sum(greatest(units, 0)) OVER (PARTITION BY category) AS of_category
    FROM products
)
SELECT product_id, category, units / 1000 AS sales,
       CASE WHEN units <= 0 THEN 'C' WHEN of_all < 0.8 THEN 'A' WHEN of_all < 0.95 THEN 'B' ELSE 'C' END AS sales_class,
       CASE WHEN units <= 0 THEN 'C' WHEN of_category < 0.8 THEN 'A' WHEN of_category < 0.95 THEN 'B' ELSE 'C' END
           AS category_class
FROM covered
