WITH means AS (
    SELECT received_date, avg(sales_volume) AS mean FROM inventory_log WHERE received_date IS NOT NULL GROUP BY ALL
), dates AS (
    SELECT received_date, mean AS daily_sales_volume,
           if(count(mean) OVER w7 = 7, avg(mean) OVER w7, NULL) AS sales_volume_mean_7d,
           if(count(mean) OVER w7 = 7, stddev_samp(mean) OVER w7, NULL) AS sales_volume_std_7d,
           if(count(mean) OVER w7 = 7, sum(mean) OVER w7, NULL) AS sales_volume_sum_7d,
           if(count(mean) OVER w14 = 14, avg(mean) OVER w14, NULL) AS sales_volume_mean_14d,
           if(count(mean) OVER w14 = 14, stddev_samp(mean) OVER w14, NULL) AS sales_volume_std_14d,
           if(count(mean) OVER w14 = 14, sum(mean) OVER w14, NULL) AS sales_volume_sum_14d,
           if(count(mean) OVER w21 = 21, avg(mean) OVER w21, NULL) AS sales_volume_mean_21d,
           if(count(mean) OVER w21 = 21, stddev_samp(mean) OVER w21, NULL) AS sales_volume_std_21d,
           if(count(mean) OVER w21 = 21, sum(mean) OVER w21, NULL) AS sales_volume_sum_21d
    FROM means
    WINDOW w7 AS (ORDER BY received_date ROWS 6 PRECEDING),
           w14 AS (ORDER BY received_date ROWS 13 PRECEDING),
           w21 AS (ORDER BY received_date ROWS 20 PRECEDING)
)
SELECT * FROM (SELECT entry_id, received_date FROM inventory_log) LEFT JOIN dates USING (received_date)
