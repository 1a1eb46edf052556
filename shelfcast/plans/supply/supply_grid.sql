WITH grid AS (
    SELECT *, unnest((SELECT list(ds) FROM weather_days)) AS ds FROM (SELECT DISTINCT * FROM product_offers)
), days AS (
    SELECT *,
           greatest(round_even(distance_km / 100, 0), 1) + if(day_classification IN ('Saturday', 'Sunday'), 1, 0)
               AS base,
           CASE weather_severity WHEN 'Catastrophic' THEN [5, 6] WHEN 'Extreme' THEN [3, 4] WHEN 'Severe' THEN [2, 2]
                                 WHEN 'Moderate' THEN [1, 1] ELSE [0, 0] END AS delay
    FROM grid JOIN weather_days USING (ds)
)
SELECT ds, offer_id, product_id, supplier_id,
       coalesce(len(seasonality), 0) = 0 OR list_contains(seasonality, monthname(ds)) AS is_in_season,
       if(distance_km IS NULL, NULL, least(base + delay[1], 21))::INT AS lead_time_low,
       if(distance_km IS NULL, NULL, least(base + delay[2], 21))::INT AS lead_time_high,
       daily_average_temperature_c AS temperature, daily_total_precipitation_mm AS precipitation,
       daily_average_wind_speed_mps AS wind_speed, weather_severity, is_weekend, is_holiday
FROM days
