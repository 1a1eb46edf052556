WITH pieces AS (
    SELECT product_id, unnest(string_split(seasonality, ',')) AS piece FROM product_seasons WHERE product_id IS NOT NULL
)
SELECT DISTINCT product_id AS unique_id,
       regexp_replace(piece, '^[\pZ\t-\r\x{85}''"\[\]()]+|[\pZ\t-\r\x{85}''"\[\]()]+$', '', 'g') AS month_name
FROM pieces
WHERE month_name <> ''
