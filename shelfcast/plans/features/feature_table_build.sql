WITH merged AS (
    SELECT product_id, received_date, sum(sales_volume) AS sales,
           arg_max(COLUMNS('delivery_lag|lead_time|inventory_turnover_rate'), entry_id)
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL
    GROUP BY product_id, received_date
), grid AS (
    SELECT product_id,
           unnest((SELECT generate_series(min(received_date), max(received_date), INTERVAL 1 DAY) FROM merged))::DATE
               AS received_date
    FROM (SELECT DISTINCT product_id FROM merged)
), carried AS (
    SELECT product_id, received_date, coalesce(sales, 0) AS sales_volume,
           last_value(delivery_lag IGNORE NULLS) OVER so_far AS taken,
           last_value(lead_time IGNORE NULLS) OVER so_far AS promised,
           last_value(inventory_turnover_rate IGNORE NULLS) OVER so_far AS rate
    FROM grid LEFT JOIN merged USING (product_id, received_date)
    WINDOW so_far AS (PARTITION BY product_id ORDER BY received_date)
), usual AS (
    SELECT product_id, first(taken ORDER BY taken_days DESC, taken) AS usual_taken,
           first(promised ORDER BY promised_days DESC, promised) AS usual_promised,
           first(rate ORDER BY rate_days DESC, rate) AS usual_rate
    FROM (SELECT *, count(taken) OVER (PARTITION BY product_id, taken) AS taken_days,
                 count(promised) OVER (PARTITION BY product_id, promised) AS promised_days,
                 count(rate) OVER (PARTITION BY product_id, rate) AS rate_days
          FROM carried)
    GROUP BY product_id
), training AS (
    SELECT product_id, received_date, sales_volume, coalesce(taken, usual_taken) AS delivery_lag,
           coalesce(promised, usual_promised) AS lead_time, coalesce(rate, usual_rate) AS inventory_turnover_rate
    FROM carried JOIN usual USING (product_id)
    WHERE received_date < DATE '2025-05-10'
), products AS (
    SELECT product_id, avg(sales_volume) AS avg_daily_sales, stddev_samp(sales_volume) AS std_daily_sales,
           avg(delivery_lag) AS avg_daily_lag, stddev_samp(delivery_lag) AS std_daily_lag,
           avg_daily_lag * std_daily_sales ** 2 + avg_daily_sales ** 2 * std_daily_lag ** 2 AS variance
    FROM training
    GROUP BY product_id
), policy AS (
    SELECT * EXCLUDE (variance), if(variance >= 0, sqrt(variance), NULL) AS std_demand_lead_time,
           1.64 * std_demand_lead_time AS safety_stock,
           avg_daily_sales * delivery_lag + safety_stock AS rop,
           trunc(avg_daily_sales * lead_time)::BIGINT AS reorder_quantity
    FROM training JOIN products USING (product_id)
)
SELECT *, year(received_date)::INT AS year, month(received_date)::INT AS month, day(received_date)::INT AS day,
       dayofyear(received_date)::INT AS dayofyear, (isodow(received_date) - 1)::INT AS dayofweek,
       quarter(received_date)::INT AS quarter, weekofyear(received_date)::INT AS weekofyear,
       lead_time - delivery_lag AS delivery_time_variation,
       coalesce(nullif(rop / avg_daily_sales, 'NaN'::DOUBLE), -1) AS reorder_point_coverage,
       nullif((rop - reorder_quantity) / inventory_turnover_rate, 'NaN'::DOUBLE) AS reorder_point_quantity_turnover
FROM policy
