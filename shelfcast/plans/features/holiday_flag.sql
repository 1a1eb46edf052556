-- Easter is found by Oudin's rule, which is not the one that the job uses.
WITH years AS (
    SELECT y, y // 100 AS c, (19 * (y % 19) + 15 + c - c // 4 - (8 * c + 13) // 25) % 30 AS h,
           h - (h // 28) * (1 - (29 // (h + 1)) * ((21 - y % 19) // 11)) AS i,
           make_date(y, 3, 26) + (i - (y + y // 4 + i + 2 - c + c // 4) % 7)::INT AS good_friday
    FROM (SELECT DISTINCT year(received_date) AS y FROM inventory_log)
)
SELECT entry_id, received_date,
       received_date = good_friday
           OR strftime(received_date, '%m-%d')
               IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
           OR (strftime(received_date, '%m-%d') = '11-20' AND y >= 2024) AS is_national_holiday,
       is_national_holiday <> is_holiday AS differs_from_log
FROM inventory_log LEFT JOIN years ON y = year(received_date)
