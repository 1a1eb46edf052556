WITH days AS (
    SELECT unique_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds,
           max(ds) - min(ds) + 1 AS span
    FROM demand_panel
    GROUP BY unique_id
), trends AS (
    SELECT unique_id, ds, span, isodow(ds) AS weekday, coalesce(y, 0) AS y,
           if(count(*) OVER around = 7, avg(coalesce(y, 0)) OVER around, NULL) AS trend
    FROM days LEFT JOIN demand_panel USING (unique_id, ds)
    WINDOW around AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), pattern AS (
    SELECT unique_id, weekday, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY unique_id) AS effect
    FROM trends
    GROUP BY unique_id, weekday
)
SELECT unique_id, ds, y, trend, if(span >= 14, effect, NULL) AS seasonal, y - trend - seasonal AS residual
FROM trends JOIN pattern USING (unique_id, weekday)
