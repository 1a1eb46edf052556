WITH names AS (
    SELECT column_name AS name, row_number() OVER () AS place
    FROM (DESCRIBE inventory_log)
    WHERE column_type IN ('INTEGER', 'DOUBLE', 'BOOLEAN')
), cells AS (
    SELECT entry_id, name, value
    FROM (UNPIVOT inventory_log
          ON COLUMNS('_days|rating|moq|lead_time|_lag|volume|stock|reorder_point|turnover|^in_|^is_')::DOUBLE
          INTO NAME name VALUE value)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pairs,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r
    FROM cells a JOIN cells b USING (entry_id)
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(pairs, 0) AS pair_count, r, coalesce(r >= 0.7, false) AS is_high
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.place > b.place)
LEFT JOIN measured USING (column_a, column_b)
