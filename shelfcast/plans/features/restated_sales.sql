WITH days AS (
    SELECT product_id AS unique_id, received_date AS ds,
           nullif(count(*) FILTER (loaded_at < DATE '2025-05-10'), 0) AS entries_before,
           sum(coalesce(sales_volume, 0)) FILTER (loaded_at < DATE '2025-05-10') AS y_before,
           count(*) AS entries, sum(coalesce(sales_volume, 0)) AS y
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date < DATE '2025-05-10'
    GROUP BY ALL
)
SELECT *, entries_before IS NULL AS is_new FROM days WHERE entries_before IS DISTINCT FROM entries
