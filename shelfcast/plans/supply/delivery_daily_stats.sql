WITH best AS (
    SELECT *
    FROM product_offers
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY supplier_rating DESC NULLS LAST, distance_km NULLS LAST, offer_id) = 1
), available AS (
    SELECT ds, is_holiday, is_weekend,
           least(greatest(coalesce(max_products, 0), 0), 50, (SELECT count(*) FROM best)) AS products_planned,
           (SELECT count(*) FROM best
            WHERE coalesce(len(seasonality), 0) = 0 OR list_contains(seasonality, monthname(ds)))
               AS total_in_season_available,
           (SELECT count(*) FROM best WHERE len(seasonality) > 0 AND NOT list_contains(seasonality, monthname(ds)))
               AS total_out_of_season_available
    FROM weather_days LEFT JOIN delivery_capacity USING (ds)
)
SELECT *,
       least(if(products_planned IN (2, 3), 1, products_planned * 3 // 10), total_out_of_season_available)
           AS out_of_season_delivered,
       least(products_planned - out_of_season_delivered, total_in_season_available) AS in_season_delivered,
       in_season_delivered + out_of_season_delivered AS products_delivered
FROM available
