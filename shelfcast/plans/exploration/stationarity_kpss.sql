WITH series AS (
    SELECT unique_id, min(ds) AS first_day, max(ds) AS last_day, (last_day - first_day + 1)::BIGINT AS day_count,
           least(ceil(12 * (day_count / 100) ** 0.25), day_count - 1)::INT AS lag_count
    FROM demand_panel
    GROUP BY unique_id
), deviations AS (
    SELECT unique_id, ds, lag_count, coalesce(y, 0) AS value, value - avg(value) OVER (PARTITION BY unique_id) AS e
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS ds FROM series)
    LEFT JOIN demand_panel USING (unique_id, ds)
), long_run AS (
    SELECT now.unique_id, sum(if(k = 0, 1, 2 * (1 - k / (now.lag_count + 1))) * now.e * earlier.e) AS weighted
    FROM (SELECT *, unnest(generate_series(0, lag_count))::INT AS k FROM deviations) AS now
    JOIN deviations AS earlier ON earlier.unique_id = now.unique_id AND earlier.ds = now.ds - k
    GROUP BY ALL
), running AS (
    SELECT unique_id, sum(s * s) AS squares, min(value) < max(value) AS varies
    FROM (SELECT *, sum(e) OVER (PARTITION BY unique_id ORDER BY ds) AS s FROM deviations)
    GROUP BY unique_id
)
SELECT unique_id, day_count, lag_count,
       if(day_count >= 30 AND varies, squares / (day_count * weighted), NULL) AS kpss_statistic,
       kpss_statistic <= 0.463 AS is_stationary
FROM series JOIN long_run USING (unique_id) JOIN running USING (unique_id)
