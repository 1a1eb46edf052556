WITH training AS (
    SELECT * FROM demand_panel WHERE ds < DATE '2025-05-10' AND y IS NOT NULL
), texts AS (
    SELECT 'category' AS column_name, category AS value, ds, y FROM training
    UNION ALL
    SELECT 'sub_category', sub_category, ds, y FROM training
), evidence AS (
    SELECT column_name, y, coalesce(avg(y) OVER everyone, 0) AS prior,
           count(y) OVER alike AS earlier_rows, coalesce(sum(y) OVER alike, 0) AS earlier_amount
    FROM texts
    WINDOW everyone AS (
               PARTITION BY column_name ORDER BY ds RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           alike AS (
               PARTITION BY column_name, value
               ORDER BY ds RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), errors AS (
    SELECT column_name, prior_weight, count(*) AS scored_rows,
           sqrt(avg(pow(y - if(earlier_rows = 0, prior,
                               (earlier_amount + prior_weight * prior) / (earlier_rows + prior_weight)), 2))) AS rmse,
           sqrt(avg(pow(y - prior, 2))) AS prior_rmse
    FROM (SELECT *, unnest([0, 1, 3, 10, 30, 100, 300, 1000]::DOUBLE[]) AS prior_weight FROM evidence)
    GROUP BY ALL
), compared AS (
    SELECT *, rmse <= min(rmse) OVER (PARTITION BY column_name) * (1 + 1e-9) AS is_least FROM errors
)
SELECT * EXCLUDE (is_least),
       prior_weight = max(if(is_least, prior_weight, NULL)) OVER (PARTITION BY column_name) AS is_best
FROM compared
