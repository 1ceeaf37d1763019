WITH names (table_name, row_id, name) AS (
    SELECT 'products', product_id, product_name FROM products
    UNION ALL
    SELECT 'warehouses', storage_id, storage_address FROM warehouses
)
SELECT table_name, row_id, min(row_id) OVER same AS first_id, count(*) OVER same AS group_size
FROM names
WHERE name IS NOT NULL
WINDOW same AS (PARTITION BY table_name, lower(rtrim(name, ' ')))
QUALIFY group_size > 1
