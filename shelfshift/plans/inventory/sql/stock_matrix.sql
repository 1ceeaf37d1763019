WITH levels AS (
    SELECT storage_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM stock_levels
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.storage_id, p.product_id, product_name, storage_address, coalesce(quantity, 0) AS quantity
FROM warehouses w
CROSS JOIN products p
LEFT JOIN levels l ON l.storage_id = w.storage_id AND l.product_id = p.product_id
