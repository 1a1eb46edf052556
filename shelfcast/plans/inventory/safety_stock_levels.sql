WITH entries AS (
    SELECT * FROM inventory_log WHERE product_id IS NOT NULL AND received_date < DATE '2025-05-10'
), lags AS (
    SELECT product_id, avg(delivery_lag) AS avg_lag, stddev_samp(delivery_lag) AS std_lag FROM entries GROUP BY ALL
), grid AS (
    SELECT product_id,
           unnest((SELECT generate_series(min(received_date), max(received_date), INTERVAL 1 DAY) FROM entries))::DATE
               AS received_date
    FROM lags
), daily AS (
    SELECT product_id, received_date, coalesce(sum(sales_volume), 0) AS sales
    FROM grid LEFT JOIN entries USING (product_id, received_date)
    GROUP BY ALL
), levels AS (
    SELECT product_id, unnest([80, 85, 90, 95, 98, 99]) AS service_level,
           unnest([0.84, 1.04, 1.28, 1.64, 2.05, 2.33])::DOUBLE AS z,
           avg(sales) AS avg_daily_sales, stddev_samp(sales) AS std_daily_sales
    FROM daily
    GROUP BY product_id
)
SELECT * EXCLUDE (variance), if(variance >= 0, sqrt(variance), NULL) AS std_demand_lead_time,
       z * std_demand_lead_time AS safety_stock, avg_daily_sales * avg_lag + safety_stock AS rop
FROM (SELECT *, avg_lag * std_daily_sales ** 2 + avg_daily_sales ** 2 * std_lag ** 2 AS variance
      FROM levels JOIN lags USING (product_id))
