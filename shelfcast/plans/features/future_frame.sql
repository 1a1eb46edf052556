WITH last_rows AS (
    SELECT * FROM demand_panel WHERE ds < DATE '2025-05-10' QUALIFY ds = max(ds) OVER (PARTITION BY unique_id)
)
SELECT unique_id, last_ds + step AS ds, step, last_ds, stock_quantity, category, sub_category, shelf_life_days
FROM (SELECT * RENAME (ds AS last_ds), unnest(generate_series(1, 28))::INT AS step FROM last_rows)
