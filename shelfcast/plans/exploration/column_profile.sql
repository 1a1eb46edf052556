WITH cells AS (
    FROM (SELECT COLUMNS('_days|rating|moq|lead_time|_lag|volume|stock|reorder_point|turnover')::DOUBLE
          FROM inventory_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT column_name FROM (DESCRIBE inventory_log) WHERE column_type IN ('INTEGER', 'DOUBLE')
)
SELECT names.column_name, count(value) AS value_count, count(cells.column_name) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       median(value) AS median_value
FROM names LEFT JOIN cells ON cells.column_name = names.column_name
GROUP BY names.column_name
