WITH entries AS (
    SELECT *, received_date < DATE '2025-05-10' AS trains
    FROM inventory_log WHERE product_id IS NOT NULL AND received_date IS NOT NULL
), merged AS (
    SELECT product_id, received_date, trains, coalesce(sum(sales_volume), 0) AS sales_volume,
           arg_max(stock_quantity, entry_id) AS stock,
           arg_max(coalesce(stock_quantity, (SELECT median(stock_quantity) FROM entries WHERE trains)), entry_id)
               AS filled_stock,
           coalesce(arg_max(supplier_id, entry_id), 'missing') AS supplier_id
    FROM entries GROUP BY product_id, received_date, trains
), codes AS (
    SELECT supplier_id, row_number() OVER (ORDER BY supplier_id) - 1 AS code FROM merged WHERE trains GROUP BY 1
), chains AS (
    SELECT 'fill_first' AS chain, *, filled_stock AS level FROM merged
    UNION ALL
    SELECT 'merge_first', *, coalesce(stock, (SELECT avg(stock) FROM merged WHERE trains)) FROM merged
)
SELECT chain, product_id, received_date, sales_volume,
       coalesce(level - lag(level) OVER (PARTITION BY chain, product_id ORDER BY received_date), 0)
           AS stock_quantity_diff,
       coalesce(code, -1) AS supplier_code
FROM chains LEFT JOIN codes USING (supplier_id)
