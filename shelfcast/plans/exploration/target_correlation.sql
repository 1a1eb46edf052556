WITH wanted AS (
    SELECT unnest(['stock_quantity', 'sales_volume']) AS target, column_name AS predictor
    FROM (DESCRIBE inventory_log)
    WHERE column_type IN ('INTEGER', 'DOUBLE', 'BOOLEAN')
), cells AS (
    SELECT entry_id, name, value
    FROM (UNPIVOT inventory_log
          ON COLUMNS('_days|rating|moq|lead_time|_lag|volume|stock|reorder_point|turnover|^in_|^is_')::DOUBLE
          INTO NAME name VALUE value)
), measured AS (
    SELECT a.name AS target, b.name AS predictor, count(*) AS pairs,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r
    FROM cells a JOIN cells b USING (entry_id)
    WHERE a.name IN ('stock_quantity', 'sales_volume')
    GROUP BY ALL
)
SELECT target, predictor, coalesce(pairs, 0) AS pair_count, r,
       row_number() OVER (PARTITION BY target ORDER BY round(abs(r), 13) DESC NULLS LAST, predictor)::INT AS place
FROM wanted LEFT JOIN measured USING (target, predictor)
WHERE target <> predictor
