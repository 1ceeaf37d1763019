WITH cells (table_name, row_id, column_name, text) AS (
    SELECT 'products', product_id,
           unnest(['product_name']),
           unnest([product_name])
    FROM products
    UNION ALL
    SELECT 'warehouses', storage_id,
           unnest(['storage_address']),
           unnest([storage_address])
    FROM warehouses
    UNION ALL
    SELECT 'job_positions', position_id,
           unnest(['position_name']),
           unnest([position_name])
    FROM job_positions
    UNION ALL
    SELECT 'employees', employee_id,
           unnest(['last_name', 'first_name']),
           unnest([last_name, first_name])
    FROM employees
), lengths AS (
    SELECT *, length(rtrim(text, ' '))::INT AS text_length FROM cells
)
SELECT table_name, column_name, row_id, if(text_length = 0, 'blank', 'too_long') AS problem,
       text_length
FROM lengths
WHERE text_length = 0 OR text_length > if(column_name = 'storage_address', 255, 50)
