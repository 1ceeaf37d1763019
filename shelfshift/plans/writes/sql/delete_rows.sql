WITH targets (table_name, row_id) AS (
    SELECT 'products', product_id FROM products
    UNION ALL
    SELECT 'warehouses', storage_id FROM warehouses
    UNION ALL
    SELECT 'job_positions', position_id FROM job_positions
    UNION ALL
    SELECT 'employees', employee_id FROM employees
    UNION ALL
    SELECT 'shifts', shift_id FROM shifts
), referrers (table_name, row_id) AS (
    SELECT 'warehouses', storage_id FROM stock_levels
    UNION ALL
    SELECT 'products', product_id FROM stock_levels
    UNION ALL
    SELECT 'job_positions', position_id FROM employees
    UNION ALL
    SELECT 'warehouses', storage_id FROM shifts
    UNION ALL
    SELECT 'employees', employee_id FROM shift_assignments
    UNION ALL
    SELECT 'shifts', shift_id FROM shift_assignments
), deletes AS (
    SELECT DISTINCT change_id, statement_id, table_name, CASE table_name
        WHEN 'products' THEN product_id WHEN 'warehouses' THEN storage_id
        WHEN 'job_positions' THEN position_id WHEN 'employees' THEN employee_id ELSE shift_id
        END AS row_id
    FROM master_changes
    WHERE action = 'delete'
      AND table_name IN ('products', 'warehouses', 'job_positions', 'employees', 'shifts')
), uses AS (
    SELECT table_name, row_id, count(r.row_id) AS blockers
    FROM targets LEFT JOIN referrers r USING (table_name, row_id)
    GROUP BY ALL
)
SELECT change_id, table_name, row_id, CASE
    WHEN u.blockers IS NULL THEN 'missing' WHEN u.blockers > 0 THEN 'blocked'
    WHEN max(u.blockers) OVER (PARTITION BY statement_id) > 0 THEN 'rolled_back' ELSE 'deleted'
    END AS status, coalesce(u.blockers, 0) AS blockers
FROM deletes LEFT JOIN uses u USING (table_name, row_id)
