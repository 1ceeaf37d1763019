WITH stock_matrix AS (
    SELECT product_name, storage_address, 0 AS quantity FROM warehouses, products
), counts AS (
    SELECT 'products' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'warehouses' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM warehouses
    UNION ALL BY NAME
    SELECT 'stock_levels' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM stock_levels
    UNION ALL BY NAME
    SELECT 'job_positions' AS object_name, count(*) AS row_count, count(COLUMNS(*))
    FROM job_positions
    UNION ALL BY NAME
    SELECT 'employees' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM employees
    UNION ALL BY NAME
    SELECT 'shifts' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM shifts
    UNION ALL BY NAME
    SELECT 'shift_assignments' AS object_name, count(*) AS row_count, count(COLUMNS(*))
    FROM shift_assignments
    UNION ALL BY NAME
    SELECT 'stock_matrix' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM stock_matrix
), by_column AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (object_name, row_count))
    INTO NAME column_name VALUE value_count
), rules AS (
    SELECT DISTINCT r.role_name, o.object_name, r.entry_kind, r.column_name,
           o.object_kind IN ('table', 'table_function') AS selectable
    FROM access_policy r JOIN access_policy o
      ON r.object_name = o.object_name OR r.object_name IS NULL AND r.schema_name = o.schema_name
    WHERE o.entry_kind = 'object' AND r.entry_kind IN ('grant', 'deny') AND r.action = 'select'
      AND r.role_name IS NOT NULL
)
SELECT g.role_name, c.object_name, c.column_name, row_count, value_count
FROM rules g JOIN by_column c USING (object_name)
WHERE g.entry_kind = 'grant' AND g.column_name IS NULL AND g.selectable AND NOT EXISTS (
    SELECT 1 FROM rules d
    WHERE d.entry_kind = 'deny' AND d.role_name = g.role_name AND d.object_name = g.object_name
      AND coalesce(d.column_name, c.column_name) = c.column_name
)
