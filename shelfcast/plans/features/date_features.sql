SELECT entry_id, received_date, year(received_date)::INT AS year, month(received_date)::INT AS month,
       day(received_date)::INT AS day, dayofyear(received_date)::INT AS dayofyear,
       (isodow(received_date) - 1)::INT AS dayofweek, weekofyear(received_date)::INT AS weekofyear,
       quarter(received_date)::INT AS quarter, monthname(received_date) AS month_name,
       dayname(received_date) AS day_name
FROM inventory_log
