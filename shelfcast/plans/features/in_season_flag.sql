WITH listed AS (
    SELECT DISTINCT product_id,
           regexp_replace(piece, '^[\pZ\t-\r\x{85}''"\[\]()]+|[\pZ\t-\r\x{85}''"\[\]()]+$', '', 'g') AS item
    FROM (SELECT product_id, unnest(string_split(seasonality, ',')) AS piece FROM product_seasons)
)
SELECT unique_id, ds, monthname(ds) AS month_name, item IS NOT NULL AS in_season
FROM demand_panel LEFT JOIN listed ON product_id = unique_id AND item = monthname(ds)
