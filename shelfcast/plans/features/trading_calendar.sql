-- Easter is found by Oudin's rule, which is not the one that the job uses.
WITH days AS (
    SELECT ds, year(ds) AS y, y // 100 AS c, (19 * (y % 19) + 15 + c - c // 4 - (8 * c + 13) // 25) % 30 AS h,
           h - (h // 28) * (1 - (29 // (h + 1)) * ((21 - y % 19) // 11)) AS i,
           ds = make_date(y, 3, 26) + (i - (y + y // 4 + i + 2 - c + c // 4) % 7)::INT
               OR strftime(ds, '%m-%d') IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
               OR (strftime(ds, '%m-%d') = '11-20' AND y >= 2024) AS national_holiday
    FROM (SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY))::DATE AS ds
          FROM inventory_log)
), booked AS (
    SELECT received_date AS ds, count(*) AS entries, sum(sales_volume) AS sales FROM inventory_log GROUP BY ALL
)
SELECT ds, dayname(ds) AS day_name, isodow(ds) > 5 AS is_weekend,
       CASE WHEN national_holiday THEN 'Holiday' WHEN is_weekend THEN day_name ELSE 'Weekday' END AS day_classification,
       coalesce(entries, 0) AS entries, coalesce(sales, 0) AS sales_volume
FROM days LEFT JOIN booked USING (ds)
