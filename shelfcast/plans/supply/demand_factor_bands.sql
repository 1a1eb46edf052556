-- Multipliers are in hundredths, so that their product is an exact integer in units of 10^-12.
WITH grid AS (
    SELECT *, unnest((SELECT list(ds) FROM weather_days)) AS ds FROM (SELECT DISTINCT * FROM product_offers)
), bands AS (
    SELECT ds, offer_id, product_id,
           if(coalesce(len(seasonality), 0) = 0 OR list_contains(seasonality, monthname(ds)), [120, 160], [60, 90])
               AS season,
           CASE precipitation_classification
                WHEN 'Violent Rainfall' THEN [50, 65] WHEN 'Heavy Rain' THEN [70, 85]
                WHEN 'Moderate Rain' THEN [85, 95] WHEN 'Light Rain' THEN [95, 105] ELSE [100, 100] END AS rain,
           CASE temperature_classification
                WHEN 'Very Hot' THEN [130, 160] WHEN 'Hot' THEN [110, 140] WHEN 'Warm' THEN [100, 120]
                WHEN 'Mild to Temperate' THEN [90, 110] WHEN 'Cool' THEN [80, 100] WHEN 'Cold' THEN [60, 90]
                WHEN 'Very Cold' THEN [40, 70] ELSE [100, 100] END AS heat,
           CASE wind_classification
                WHEN 'Storm / Hurricane Force' THEN [40, 60] WHEN 'Very Strong Wind / Gale' THEN [60, 80]
                WHEN 'Moderate to Strong Wind' THEN [80, 95] WHEN 'Gentle to Fresh Breeze' THEN [95, 105]
                ELSE [100, 100] END AS wind,
           CASE WHEN is_holiday THEN [130, 180] WHEN day_classification IN ('Saturday', 'Sunday') THEN [120, 150]
                ELSE [100, 100] END AS day_off,
           CASE weather_severity
                WHEN 'Catastrophic' THEN [20, 40] WHEN 'Extreme' THEN [30, 60] WHEN 'Severe' THEN [50, 80]
                WHEN 'Moderate' THEN [80, 100] ELSE [100, 100] END AS severity
    FROM grid JOIN weather_days USING (ds)
), products AS (
    SELECT *, [season[i]::BIGINT * rain[i] * heat[i] * wind[i] * day_off[i] * severity[i] FOR i IN [1, 2]] AS exact
    FROM bands
), thousandths AS (
    SELECT *, [least(greatest((p + 499_999_999 + p // 1_000_000_000 % 2) // 1_000_000_000, 100), 3000) FOR p IN exact]
        AS ends
    FROM products
)
SELECT ds, offer_id, product_id, ends[1] / 1000 AS factor_low, ends[2] / 1000 AS factor_high
FROM thousandths
