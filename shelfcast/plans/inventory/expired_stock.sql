WITH entries AS (
    SELECT *, max(received_date) OVER () AS as_of, shelf_life_days < as_of - received_date AS expired FROM inventory_log
)
SELECT category, as_of, count(*) AS entries, count(*) FILTER (expired) AS expired_entries,
       coalesce(sum(stock_quantity) FILTER (expired AND stock_quantity > 0), 0) AS expired_units,
       count(DISTINCT product_id) FILTER (expired) AS expired_products, avg(shelf_life_days) AS mean_shelf_life_days
FROM entries
WHERE received_date IS NOT NULL AND shelf_life_days IS NOT NULL
GROUP BY ALL
