WITH entries AS (
    SELECT product_id, received_date, entry_id, supplier_id, supplier, supplier_rating,
           if(regexp_full_match(distance_km, ' *[+-]?[0-9]+ *'), try_cast(distance_km AS INT), NULL) AS distance_km
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL AND supplier_id IS NOT NULL
)
SELECT *, count(DISTINCT supplier_id) OVER product_day AS candidates
FROM entries
WINDOW product_day AS (PARTITION BY product_id, received_date)
QUALIFY row_number() OVER (product_day ORDER BY supplier_rating DESC NULLS LAST, distance_km NULLS LAST, entry_id) = 1
