WITH days AS (
    SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY))::DATE AS ds
    FROM inventory_log
), totals AS (
    SELECT ds, unnest(['sales_volume', 'stock_quantity']) AS measure,
           unnest([coalesce(sum(sales_volume), 0), coalesce(sum(stock_quantity), 0)]) AS total
    FROM days LEFT JOIN inventory_log ON received_date = ds
    GROUP BY ds
), trends AS (
    SELECT *, if(count(*) OVER around = 7, avg(total) OVER around, NULL) AS trend,
           lag(total) OVER (PARTITION BY measure ORDER BY ds) AS before
    FROM totals
    WINDOW around AS (PARTITION BY measure ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), pattern AS (
    SELECT measure, isodow(ds) AS weekday,
           avg(total - trend) - avg(avg(total - trend)) OVER (PARTITION BY measure) AS effect
    FROM trends
    GROUP BY measure, weekday
), persistence AS (
    SELECT measure, if(min(total) < max(total) AND min(before) < max(before), corr(total, before), NULL) AS r
    FROM trends
    WHERE before IS NOT NULL
    GROUP BY measure
)
SELECT measure, ds, total, trend, if((SELECT count(*) FROM days) >= 14, effect, NULL) AS seasonal,
       total - trend - if((SELECT count(*) FROM days) >= 14, effect, NULL) AS residual, r AS lag1_autocorrelation
FROM (SELECT *, isodow(ds) AS weekday FROM trends)
JOIN pattern USING (measure, weekday)
LEFT JOIN persistence USING (measure)
