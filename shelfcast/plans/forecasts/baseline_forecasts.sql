WITH history AS (
    SELECT unique_id, ds, coalesce(y, 0) AS y FROM demand_panel WHERE ds < DATE '2025-05-10'
), recent AS (
    SELECT unique_id, max(ds) AS last_ds, arg_max(y, ds) AS naive, avg(y) AS mean7, 1.64 * stddev_samp(y) AS margin,
           unnest(generate_series(1, 28))::INT AS step
    FROM (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) <= 7)
    GROUP BY unique_id
), weekdays AS (
    SELECT unique_id, isodow(ds) AS weekday, arg_max(y, ds) AS same_weekday FROM history GROUP BY ALL
)
SELECT unique_id, last_ds + step AS ds, step, naive, coalesce(same_weekday, naive) AS seasonal_naive, mean7,
       mean7 - margin AS mean7_lo_90, mean7 + margin AS mean7_hi_90
FROM (SELECT *, isodow(last_ds + step) AS weekday FROM recent) LEFT JOIN weekdays USING (unique_id, weekday)
