SELECT p.unique_id, p.ds, p.y, d.y AS y_day_before, w.y AS y_week_before, m.y AS y_month_before,
       weeks.total AS previous_week_sum, months.total AS previous_month_sum,
       coalesce(p.y - lag(p.y) OVER (PARTITION BY p.unique_id ORDER BY p.ds), 0) AS y_diff
FROM demand_panel p
LEFT JOIN demand_panel d ON d.unique_id = p.unique_id AND d.ds = p.ds - 1
LEFT JOIN demand_panel w ON w.unique_id = p.unique_id AND w.ds = p.ds - 7
LEFT JOIN demand_panel m ON m.unique_id = p.unique_id AND m.ds = (p.ds - INTERVAL 1 MONTH)::DATE
LEFT JOIN (SELECT unique_id, date_trunc('week', ds) AS start, sum(y) AS total FROM demand_panel GROUP BY ALL) AS weeks
       ON weeks.unique_id = p.unique_id AND weeks.start = date_trunc('week', p.ds - 7)
LEFT JOIN (SELECT unique_id, date_trunc('month', ds) AS start, sum(y) AS total FROM demand_panel GROUP BY ALL) AS months
       ON months.unique_id = p.unique_id AND months.start = date_trunc('month', p.ds - INTERVAL 1 MONTH)
