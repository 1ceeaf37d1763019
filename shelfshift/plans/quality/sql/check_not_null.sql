WITH cells (table_name, row_id, second_id, column_name, missing) AS (
    SELECT 'products', product_id, NULL,
           unnest(['product_id', 'product_name', 'weight', 'length', 'height', 'width']),
           unnest([product_id IS NULL, product_name IS NULL, weight IS NULL, length IS NULL, height
                   IS NULL, width IS NULL])
    FROM products
    UNION ALL
    SELECT 'warehouses', storage_id, NULL,
           unnest(['storage_id', 'storage_address']),
           unnest([storage_id IS NULL, storage_address IS NULL])
    FROM warehouses
    UNION ALL
    SELECT 'stock_levels', storage_id, product_id,
           unnest(['storage_id', 'product_id', 'quantity']),
           unnest([storage_id IS NULL, product_id IS NULL, quantity IS NULL])
    FROM stock_levels
    UNION ALL
    SELECT 'job_positions', position_id, NULL,
           unnest(['position_id']),
           unnest([position_id IS NULL])
    FROM job_positions
    UNION ALL
    SELECT 'employees', employee_id, NULL,
           unnest(['employee_id', 'last_name', 'first_name', 'birth_date', 'hire_date',
                   'position_id']),
           unnest([employee_id IS NULL, last_name IS NULL, first_name IS NULL, birth_date IS NULL,
                   hire_date IS NULL, position_id IS NULL])
    FROM employees
    UNION ALL
    SELECT 'shifts', shift_id, NULL,
           unnest(['shift_id', 'begin_ts', 'end_ts', 'storage_id']),
           unnest([shift_id IS NULL, begin_ts IS NULL, end_ts IS NULL, storage_id IS NULL])
    FROM shifts
    UNION ALL
    SELECT 'shift_assignments', employee_id, shift_id,
           unnest(['employee_id', 'shift_id']),
           unnest([employee_id IS NULL, shift_id IS NULL])
    FROM shift_assignments
)
SELECT table_name, column_name, row_id, second_id FROM cells WHERE missing
