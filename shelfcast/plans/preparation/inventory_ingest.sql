WITH converted AS (
    SELECT *, CASE WHEN regexp_full_match(distance_km, ' *[+-]?[0-9]+ *') THEN try_cast(distance_km AS INT) END AS km
    FROM inventory_log
)
SELECT entry_id, product_id, received_date, sales_volume, km AS distance_km,
       CASE WHEN product_id IS NULL THEN 'no_product'
            WHEN received_date IS NULL THEN 'no_date'
            WHEN converted.distance_km IS NOT NULL AND km IS NULL THEN 'bad_distance' END AS reject_reason
FROM converted
