WITH usable AS (
    SELECT DISTINCT change_id, changed_at, storage_id, product_id,
           CASE WHEN action <> 'delete' THEN quantity END AS quantity
    FROM stock_changes
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
      AND (action = 'delete' OR action IN ('insert', 'update') AND quantity BETWEEN 0 AND 32767)
), numbered AS (
    SELECT *, row_number() OVER pair AS place,
           count(*) FILTER (quantity IS DISTINCT FROM 0) OVER pair AS run
    FROM usable
    WINDOW pair AS (PARTITION BY storage_id, product_id ORDER BY changed_at, change_id)
), stock_outs AS (
    SELECT storage_id, product_id, arg_min(change_id, place) AS change_id,
           min(changed_at) AS out_from, count(*) AS report_count, max(place) + 1 AS place
    FROM numbered WHERE quantity = 0
    GROUP BY storage_id, product_id, run
)
SELECT o.change_id, storage_id, product_id, out_from, n.changed_at AS out_until, report_count,
       CASE WHEN n.change_id IS NULL THEN 'open' WHEN n.quantity IS NULL THEN 'delisted'
            ELSE 'restocked' END AS ended_by
FROM stock_outs o LEFT JOIN numbered n USING (storage_id, product_id, place)
