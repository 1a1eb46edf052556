WITH merged AS (
    SELECT product_id, received_date, sum(sales_volume) AS sales_volume,
           arg_max(COLUMNS(* EXCLUDE (entry_id, loaded_at, product_id, received_date, sales_volume)), entry_id)
    FROM inventory_log
    WHERE product_id IS NOT NULL AND received_date IS NOT NULL
    GROUP BY product_id, received_date
), grid AS (
    SELECT product_id,
           unnest((SELECT generate_series(min(received_date), max(received_date), INTERVAL 1 DAY) FROM merged))::DATE
               AS received_date
    FROM (SELECT DISTINCT product_id FROM merged)
), carried AS (
    SELECT product_id, received_date, coalesce(sales_volume, 0) AS sales_volume,
           last_value(COLUMNS(* EXCLUDE (product_id, received_date, sales_volume)) IGNORE NULLS)
               OVER (PARTITION BY product_id ORDER BY received_date)
    FROM (SELECT * FROM grid LEFT JOIN merged USING (product_id, received_date))
), numbers AS (
    SELECT product_id, name, value, count(*) AS days
    FROM (UNPIVOT carried
          ON COLUMNS('_days|rating|moq|lead_time|_lag|stock|reorder_point|turnover|^in_|^is_')::DOUBLE
          INTO NAME name VALUE value)
    GROUP BY ALL
), usual AS (
    SELECT product_id, map(list(name), list(value)) AS usual
    FROM (SELECT product_id, name, first(value ORDER BY days DESC, value) AS value FROM numbers GROUP BY ALL)
    GROUP BY product_id
)
SELECT product_id, received_date, sales_volume, coalesce(lpo, DATE '1970-01-01') AS lpo,
       coalesce(COLUMNS('^product$|category|unit_of|storage|status|^supplier(_id)?$|_km|demand|classif|severity'),
                'missing'),
       coalesce(shelf_life_days, usual['shelf_life_days']::INT) AS shelf_life_days,
       coalesce(maximum_days_on_sale, usual['maximum_days_on_sale']::INT) AS maximum_days_on_sale,
       coalesce(supplier_rating, usual['supplier_rating']) AS supplier_rating,
       coalesce(moq, usual['moq']::INT) AS moq,
       coalesce(lead_time, usual['lead_time']::INT) AS lead_time,
       coalesce(delivery_lag, usual['delivery_lag']::INT) AS delivery_lag,
       coalesce(stock_quantity, usual['stock_quantity']) AS stock_quantity,
       coalesce(min_stock, usual['min_stock']::INT) AS min_stock,
       coalesce(max_stock, usual['max_stock']::INT) AS max_stock,
       coalesce(reorder_point, usual['reorder_point']::INT) AS reorder_point,
       coalesce(inventory_turnover_rate, usual['inventory_turnover_rate']) AS inventory_turnover_rate,
       coalesce(doi_inventory_turnover, usual['doi_inventory_turnover']) AS doi_inventory_turnover,
       coalesce(in_season, usual['in_season'] = 1) AS in_season,
       coalesce(is_holiday, usual['is_holiday'] = 1) AS is_holiday,
       coalesce(is_weekend, usual['is_weekend'] = 1) AS is_weekend
FROM carried LEFT JOIN usual AS commonest USING (product_id)
