WITH cells AS (
    SELECT entry_id, received_date,
           unnest(['category', 'sub_category']) AS name, unnest([category, sub_category]) AS value
    FROM inventory_log
), features AS (
    SELECT name, value, count(*) AS frequency, (row_number() OVER (ORDER BY name, value) - 1)::INT AS feature_index
    FROM cells
    WHERE received_date < DATE '2025-05-10' AND value IS NOT NULL
    GROUP BY name, value
), usual AS (
    SELECT name, first(value ORDER BY frequency DESC, value) AS commonest FROM features GROUP BY name
)
SELECT entry_id, feature_index, features.name || '_' || features.value AS feature_name
FROM cells
JOIN usual USING (name)
JOIN features ON features.name = cells.name AND features.value = coalesce(cells.value, commonest)
