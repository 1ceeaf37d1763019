WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), held AS (
    SELECT DISTINCT * FROM shift_assignments JOIN timed USING (shift_id)
), open_shifts AS (
    SELECT * FROM shifts ANTI JOIN shift_assignments USING (shift_id)
    WHERE begin_ts >= '2024-02-01' AND date_diff('minute', begin_ts, end_ts) BETWEEN 480 AND 1440
), locals AS (
    SELECT storage_id, employee_id, count(DISTINCT shift_id) AS local_shift_count
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
    GROUP BY ALL
)
SELECT shift_id, employee_id, storage_id, local_shift_count
FROM open_shifts o JOIN locals l USING (storage_id)
WHERE NOT EXISTS (
    SELECT 1 FROM held h
    WHERE h.employee_id = l.employee_id
      AND date_diff('minute', least(h.end_ts, o.end_ts), greatest(h.begin_ts, o.begin_ts)) < 480)
