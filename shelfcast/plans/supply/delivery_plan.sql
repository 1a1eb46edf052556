WITH best AS (
    SELECT *
    FROM product_offers
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY supplier_rating DESC NULLS LAST, distance_km NULLS LAST, offer_id) = 1
), daily AS (
    SELECT *, coalesce(len(seasonality), 0) = 0 OR list_contains(seasonality, monthname(ds)) AS is_in_season
    FROM (SELECT *, unnest((SELECT list(ds) FROM weather_days)) AS ds FROM best)
), ranked AS (
    SELECT *, least(greatest(coalesce(max_products, 0), 0), 50, count(*) OVER (PARTITION BY ds)) AS n,
           count(*) FILTER (NOT is_in_season) OVER (PARTITION BY ds) AS out_of_season,
           row_number() OVER (PARTITION BY ds, is_in_season ORDER BY product NULLS LAST, product_id) AS place
    FROM daily LEFT JOIN delivery_capacity USING (ds)
), quotas AS (
    SELECT *, least(CASE WHEN n IN (2, 3) THEN 1 ELSE n * 3 // 10 END, out_of_season) AS n_out FROM ranked
)
SELECT ds, product_id, is_in_season, offer_id, product, category, supplier_id, supplier_rating, distance_km,
       weather_severity
FROM quotas JOIN weather_days USING (ds)
WHERE place <= if(is_in_season, n - n_out, n_out)
