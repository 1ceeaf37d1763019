WITH running AS (
    SELECT change_id, max({'begin': begin_ts, 'id': shift_id}).id AS shift_id
    FROM stock_changes JOIN shifts USING (storage_id)
    WHERE changed_at BETWEEN begin_ts AND end_ts
      AND date_diff('minute', begin_ts, end_ts) BETWEEN 480 AND 1440
    GROUP BY change_id
)
SELECT storage_id, shift_id,
       count(DISTINCT change_id) AS change_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(shift_id IN (SELECT shift_id FROM shift_assignments WHERE employee_id IS NOT NULL),
                false) AS staffed
FROM stock_changes LEFT JOIN running USING (change_id)
WHERE storage_id IS NOT NULL
GROUP BY storage_id, shift_id
