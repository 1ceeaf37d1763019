WITH levels AS (
    SELECT storage_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM stock_levels
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY quantity DESC, storage_id)::INT
           AS rank_no,
       storage_id, storage_address, quantity
FROM levels JOIN warehouses USING (storage_id) JOIN products USING (product_id)
WHERE quantity > 0
QUALIFY rank_no <= 3
