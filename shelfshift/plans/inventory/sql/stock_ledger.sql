WITH changes AS (
    SELECT DISTINCT storage_id, product_id, changed_at, change_id,
           if(action = 'delete', 0, quantity) AS level
    FROM stock_changes
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
      AND (action = 'delete' OR action IN ('insert', 'update') AND quantity BETWEEN 0 AND 32767)
), starts AS (
    SELECT storage_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS start
    FROM (SELECT storage_id, product_id, quantity FROM stock_levels
          UNION ALL SELECT storage_id, product_id, 0 FROM changes)
    WHERE storage_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, date_trunc('month', changed_at)::DATE AS changed_in,
           level - coalesce(lag(level) OVER (
               PARTITION BY storage_id, product_id ORDER BY changed_at, change_id), start) AS step
    FROM changes JOIN starts USING (storage_id, product_id)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM stock_changes
)
SELECT storage_id, product_id, month_start,
       coalesce(arg_max(level, (changed_at, change_id)) FILTER (changed_in < month_start),
                starts.start) AS opening,
       coalesce(sum(step) FILTER (changed_in = month_start AND step > 0), 0)::BIGINT AS received,
       coalesce(sum(-step) FILTER (changed_in = month_start AND step < 0), 0)::BIGINT AS issued,
       coalesce(arg_max(level, (changed_at, change_id)) FILTER (changed_in <= month_start),
                starts.start) AS closing
FROM starts CROSS JOIN months LEFT JOIN steps USING (storage_id, product_id)
GROUP BY storage_id, product_id, month_start, starts.start
