WITH cells (table_name, row_id, second_id, column_name, bad_value) AS (
    SELECT 'products', product_id, NULL,
           unnest(['weight', 'length', 'height', 'width']),
           unnest([weight, length, height, width])
    FROM products
    UNION ALL
    SELECT 'stock_levels', storage_id, product_id,
           unnest(['quantity']),
           unnest([quantity])
    FROM stock_levels
    UNION ALL
    SELECT 'job_positions', position_id, NULL,
           unnest(['salary']),
           unnest([salary])
    FROM job_positions
)
SELECT table_name, column_name, row_id, second_id, bad_value::DECIMAL(12, 2) AS bad_value
FROM cells
WHERE CASE column_name WHEN 'quantity' THEN bad_value NOT BETWEEN 0 AND 32767
                       WHEN 'salary' THEN bad_value NOT BETWEEN 10000 AND 200000
                       ELSE bad_value <= 0 END
