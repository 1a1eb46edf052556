SELECT entry_id, received_date, lpo,
       coalesce(COLUMNS('_days|rating|moq|lead_time|_lag|volume|stock|reorder_point|turnover'), 0),
       coalesce(COLUMNS('^in_|^is_')::INT, 0),
       coalesce(CASE WHEN regexp_full_match(distance_km, ' *[+-]?[0-9]+ *') THEN try_cast(distance_km AS INT) END, 0)
           AS distance_km
FROM inventory_log
