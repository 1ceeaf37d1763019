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
), days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE,
        INTERVAL 1 DAY))::DATE
        AS stock_date
    FROM stock_changes
), periods AS (
    SELECT product_id, quantity, changed_at::DATE AS since,
           lead(changed_at::DATE, 1, 'infinity'::DATE)
               OVER (PARTITION BY storage_id, product_id ORDER BY changed_at, change_id) AS until
    FROM (FROM usable UNION ALL BY NAME SELECT *, '-infinity'::TIMESTAMP AS changed_at FROM levels)
), totals AS (
    SELECT product_id, stock_date, sum(quantity) AS total
    FROM periods JOIN days ON since <= stock_date AND stock_date < until
    GROUP BY ALL
)
SELECT product_id, stock_date, coalesce(total, 0)::BIGINT AS total
FROM (products CROSS JOIN days) LEFT JOIN totals USING (product_id, stock_date)
