SELECT min(entry_id) AS entry_id, arg_min(loaded_at, entry_id) AS loaded_at, * EXCLUDE (entry_id, loaded_at),
       count(*) AS copies
FROM inventory_log
GROUP BY ALL
