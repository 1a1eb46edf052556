WITH entries AS (
    SELECT *, date_trunc(freq, received_date)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month']) AS freq FROM inventory_log)
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL
), merged AS (
    SELECT freq, product_id, period_start, count(*) AS entries, sum(sales_volume) AS sales,
           arg_max(stock_quantity, (received_date, entry_id)) AS stock,
           arg_max(category, (received_date, entry_id)) AS category
    FROM entries
    GROUP BY ALL
), periods AS (
    SELECT freq,
           unnest(generate_series(min(period_start), max(period_start), ('1 ' || freq)::INTERVAL))::DATE AS period_start
    FROM merged
    GROUP BY freq
)
SELECT freq, product_id, period_start, coalesce(entries, 0) AS entries, coalesce(sales, 0) AS sales_volume,
       coalesce(last_value(stock IGNORE NULLS) OVER so_far, 0) AS stock_quantity,
       coalesce(last_value(category IGNORE NULLS) OVER so_far, 'missing') AS category
FROM (SELECT DISTINCT freq, product_id FROM merged)
JOIN periods USING (freq)
LEFT JOIN merged USING (freq, product_id, period_start)
WINDOW so_far AS (PARTITION BY freq, product_id ORDER BY period_start)
