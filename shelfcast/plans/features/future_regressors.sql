-- Easter is found by Oudin's rule, which is not the one that the job uses.
WITH future AS (
    SELECT unique_id, max(ds) + unnest(generate_series(1, 7))::INT AS ds
    FROM demand_panel
    WHERE demand_panel.ds < DATE '2025-05-10'
    GROUP BY unique_id
), years AS (
    SELECT n, n // 100 AS c, (19 * (n % 19) + 15 + c - c // 4 - (8 * c + 13) // 25) % 30 AS h,
           h - (h // 28) * (1 - (29 // (h + 1)) * ((21 - n % 19) // 11)) AS i,
           make_date(n, 3, 26) + (i - (n + n // 4 + i + 2 - c + c // 4) % 7)::INT AS good_friday
    FROM (SELECT DISTINCT year(ds) AS n FROM future)
), listed AS (
    SELECT DISTINCT product_id,
           regexp_replace(piece, '^[\pZ\t-\r\x{85}''"\[\]()]+|[\pZ\t-\r\x{85}''"\[\]()]+$', '', 'g') AS item
    FROM (SELECT product_id, unnest(string_split(seasonality, ',')) AS piece FROM product_seasons)
)
SELECT unique_id, ds,
       coalesce(last_value(stock_quantity IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds),
                last_value(stock_quantity IGNORE NULLS) OVER (PARTITION BY unique_id ORDER BY ds DESC))
           AS stock_quantity,
       ds = good_friday
           OR strftime(ds, '%m-%d') IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
           OR (strftime(ds, '%m-%d') = '11-20' AND n >= 2024) AS is_holiday,
       item IS NOT NULL AS in_season
FROM future
LEFT JOIN demand_panel USING (unique_id, ds)
LEFT JOIN years ON n = year(ds)
LEFT JOIN listed ON product_id = unique_id AND item = monthname(ds)
