WITH levels AS (
    SELECT storage_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM stock_levels
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), usable AS (
    SELECT DISTINCT change_id, changed_at, storage_id, product_id,
           CASE WHEN action <> 'delete' THEN quantity END AS quantity
    FROM stock_changes
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
      AND (action = 'delete' OR action IN ('insert', 'update') AND quantity BETWEEN 0 AND 32767)
), winners AS (
    SELECT * FROM usable SEMI JOIN warehouses USING (storage_id)
        SEMI JOIN products USING (product_id)
    QUALIFY row_number()
        OVER (PARTITION BY storage_id, product_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT storage_id, product_id, if(change_id IS NULL, l.quantity, w.quantity) AS quantity,
        change_id
    FROM levels l FULL JOIN winners w USING (storage_id, product_id)
)
SELECT * FROM merged WHERE quantity IS NOT NULL
