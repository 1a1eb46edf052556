WITH arrived AS (
    SELECT received_date, sales_volume,
           max(received_date) OVER (ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - received_date AS behind
    FROM inventory_log
), judged AS (
    SELECT *, received_date IS NULL OR coalesce(behind >= 2, false) AS rejected FROM arrived
)
SELECT received_date,
       count(*) FILTER (NOT rejected) AS accepted_entries,
       coalesce(sum(sales_volume) FILTER (NOT rejected), 0) AS accepted_sales,
       count(*) FILTER (rejected) AS rejected_entries,
       coalesce(sum(sales_volume) FILTER (rejected), 0) AS rejected_sales,
       (max(behind) FILTER (rejected))::INT AS max_days_behind,
       coalesce(max(received_date) OVER () - received_date >= 2, false) AS is_closed
FROM judged
GROUP BY received_date
