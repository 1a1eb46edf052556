WITH merged AS (
    SELECT product_id, received_date, count(*) AS entries, sum(sales_volume) AS sales
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT product_id,
           unnest((SELECT generate_series(min(received_date), max(received_date), INTERVAL 1 DAY) FROM merged))::DATE
               AS received_date
    FROM (SELECT DISTINCT product_id FROM merged)
)
SELECT if(received_date < DATE '2025-05-10', 'train', 'compare') AS split_name, product_id,
       count(*) AS day_count, count(entries) AS observed_days,
       min(received_date) AS first_date, max(received_date) AS last_date, coalesce(sum(sales), 0) AS sales_volume
FROM grid LEFT JOIN merged USING (product_id, received_date)
GROUP BY ALL
