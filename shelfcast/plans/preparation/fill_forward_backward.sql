WITH filled AS (
    SELECT unique_id, ds, y,
           coalesce(last_value(COLUMNS('stock|category|shelf') IGNORE NULLS) OVER (series ORDER BY ds),
                    last_value(COLUMNS('stock|category|shelf') IGNORE NULLS) OVER (series ORDER BY ds DESC))
    FROM demand_panel
    WINDOW series AS (PARTITION BY unique_id)
)
SELECT unique_id, ds, y, stock_quantity, coalesce(COLUMNS('category'), 'unknown'),
       coalesce(shelf_life_days, (SELECT median(shelf_life_days::DOUBLE) FROM filled), 0) AS shelf_life_days
FROM filled
