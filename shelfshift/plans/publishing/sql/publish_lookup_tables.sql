WITH keyed AS (
    SELECT 'stock_levels' AS table_name, product_id AS lookup_key, storage_id AS id
    FROM stock_levels
    UNION ALL
    SELECT 'shift_assignments', employee_id, shift_id FROM shift_assignments
    UNION ALL
    SELECT 'shifts', year(begin_ts) * 100 + month(begin_ts), shift_id FROM shifts
)
SELECT table_name, lookup_key, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM keyed GROUP BY table_name, lookup_key
