WITH held AS (
    SELECT * FROM stock_levels JOIN products USING (product_id) WHERE quantity > 0
)
SELECT storage_id,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity::DECIMAL(20, 0) * weight) FILTER (weight > 0), 0)::DECIMAL(38, 2)
           AS total_weight,
       coalesce(sum(quantity::DECIMAL(20, 0) * length * height * width)
                FILTER (length > 0 AND height > 0 AND width > 0), 0)::DECIMAL(38, 6) AS total_volume
FROM warehouses LEFT JOIN held USING (storage_id)
GROUP BY storage_id
