WITH usable AS (
    SELECT DISTINCT change_id, changed_at, storage_id, product_id,
           CASE WHEN action <> 'delete' THEN quantity END AS quantity
    FROM stock_changes
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
      AND (action = 'delete' OR action IN ('insert', 'update') AND quantity BETWEEN 0 AND 32767)
), effective AS (
    SELECT * FROM usable
    QUALIFY quantity IS DISTINCT FROM
        lag(quantity) OVER (PARTITION BY storage_id, product_id ORDER BY changed_at, change_id)
)
SELECT change_id, storage_id, product_id, quantity, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY storage_id, product_id ORDER BY changed_at, change_id)
           AS valid_to
FROM effective
QUALIFY quantity IS NOT NULL
