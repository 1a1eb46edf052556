WITH entries AS (
    SELECT DISTINCT product_id AS unique_id, received_date AS ds,
           sales_volume, stock_quantity, shelf_life_days, category
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL
), merged AS (
    SELECT unique_id, ds, sum(sales_volume) AS y, avg(stock_quantity) AS stock_quantity,
           min(shelf_life_days) AS shelf_life_days, max(category) AS category
    FROM entries
    GROUP BY ALL
), grid AS (
    SELECT unique_id, unnest((SELECT generate_series(min(ds), max(ds), INTERVAL 1 DAY) FROM merged))::DATE AS ds
    FROM (SELECT DISTINCT unique_id FROM merged)
)
SELECT unique_id, ds, coalesce(y, 0) AS y,
       coalesce(last_value(stock_quantity IGNORE NULLS) OVER so_far, 0) AS stock_quantity,
       coalesce(last_value(shelf_life_days IGNORE NULLS) OVER so_far, 0) AS shelf_life_days,
       coalesce(last_value(category IGNORE NULLS) OVER so_far, 'missing') AS category
FROM grid LEFT JOIN merged USING (unique_id, ds)
WINDOW so_far AS (PARTITION BY unique_id ORDER BY ds)
