WITH worked AS (
    SELECT DISTINCT employee_id, position_id, shift_id, storage_id, begin_ts, end_ts
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
    WHERE date_diff('minute', begin_ts, end_ts) BETWEEN 480 AND 1440
), staffed AS (
    SELECT DISTINCT storage_id, begin_ts, end_ts FROM worked
)
SELECT storage_id, a.end_ts AS gap_begin, min(b.begin_ts) AS gap_end,
       date_diff('minute', gap_begin, gap_end) AS gap_minutes
FROM staffed a JOIN staffed b USING (storage_id)
WHERE b.end_ts > a.end_ts
GROUP BY storage_id, a.end_ts
HAVING min(b.begin_ts) > a.end_ts
