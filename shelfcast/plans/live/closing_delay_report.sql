WITH arrived AS (
    SELECT received_date, sales_volume, max(received_date) OVER (ORDER BY entry_id) - received_date AS behind
    FROM inventory_log WHERE received_date IS NOT NULL
), delays AS (
    SELECT closing_days,
           (SELECT count(*) FROM arrived WHERE behind < closing_days) AS accepted_entries,
           (SELECT count(*) FROM arrived WHERE behind >= closing_days) AS rejected_entries,
           (SELECT coalesce(sum(sales_volume), 0) FROM arrived WHERE behind >= closing_days) AS rejected_sales,
           (SELECT count(DISTINCT received_date) FROM arrived WHERE behind >= closing_days) AS incomplete_days
    FROM (SELECT DISTINCT (behind + 1)::INT AS closing_days FROM arrived)
), shares AS (
    SELECT *, accepted_entries / (accepted_entries + rejected_entries) AS accepted_share FROM delays
)
SELECT *, closing_days = (SELECT min(closing_days) FROM shares WHERE accepted_share >= 0.99) AS is_recommended
FROM shares
