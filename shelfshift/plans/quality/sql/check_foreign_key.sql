WITH orphans (table_name, column_name, row_id, second_id, missing_id) AS (
    SELECT 'stock_levels', 'storage_id', storage_id, product_id, storage_id
    FROM stock_levels ANTI JOIN warehouses USING (storage_id)
    UNION ALL
    SELECT 'stock_levels', 'product_id', storage_id, product_id, product_id
    FROM stock_levels ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'employees', 'position_id', employee_id, NULL, position_id
    FROM employees ANTI JOIN job_positions USING (position_id)
    UNION ALL
    SELECT 'shifts', 'storage_id', shift_id, NULL, storage_id
    FROM shifts ANTI JOIN warehouses USING (storage_id)
    UNION ALL
    SELECT 'shift_assignments', 'employee_id', employee_id, shift_id, employee_id
    FROM shift_assignments ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'shift_assignments', 'shift_id', employee_id, shift_id, shift_id
    FROM shift_assignments ANTI JOIN shifts USING (shift_id)
)
SELECT * FROM orphans WHERE missing_id IS NOT NULL
