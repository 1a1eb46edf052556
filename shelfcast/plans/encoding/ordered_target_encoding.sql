WITH panel AS (
    SELECT *, if(ds < DATE '2025-05-10', y, NULL) AS known FROM demand_panel
)
SELECT unique_id, ds, coalesce(avg(known) OVER everyone, 0) AS prior_mean,
       count(known) OVER categories AS category_rows,
       (coalesce(sum(known) OVER categories, 0) + 10 * prior_mean) / (category_rows + 10) AS category_encoded,
       count(known) OVER sub_categories AS sub_category_rows,
       (coalesce(sum(known) OVER sub_categories, 0) + 10 * prior_mean) / (sub_category_rows + 10)
           AS sub_category_encoded
FROM panel
WINDOW everyone AS (ORDER BY ds RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       categories AS (PARTITION BY category ORDER BY ds RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       sub_categories AS (
           PARTITION BY sub_category ORDER BY ds RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
