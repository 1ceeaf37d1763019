SELECT storage_id, changed_at::DATE AS change_date, count(*) AS change_count,
       count(*) FILTER (action IN ('insert', 'update') AND quantity = 0) AS zero_count,
       count(*) FILTER (action IN ('insert', 'update')
                        AND coalesce(quantity, -1) NOT BETWEEN 0 AND 32767) AS bad_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 3600 SECOND) AS late_count
FROM (SELECT DISTINCT * FROM stock_changes)
GROUP BY ALL
