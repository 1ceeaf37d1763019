WITH levels AS (
    SELECT storage_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM stock_levels
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id,
       count(*) FILTER (quantity > 0) AS in_stock,
       count(*) FILTER (quantity <= 0) AS sold_out,
       (SELECT count(*) FROM warehouses) - count(quantity) AS not_carried
FROM products LEFT JOIN (levels JOIN warehouses USING (storage_id)) USING (product_id)
GROUP BY product_id
