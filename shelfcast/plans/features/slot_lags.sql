WITH slotted AS (
    SELECT entry_id, received_date, row_number() OVER (PARTITION BY received_date ORDER BY entry_id) - 1 AS slot,
           sales_volume
    FROM inventory_log
    WHERE received_date IS NOT NULL
)
SELECT *, lag(sales_volume, 1) OVER same_slot AS sales_volume_lag_1,
       lag(sales_volume, 2) OVER same_slot AS sales_volume_lag_2,
       lag(sales_volume, 3) OVER same_slot AS sales_volume_lag_3
FROM slotted
WINDOW same_slot AS (PARTITION BY slot ORDER BY received_date)
