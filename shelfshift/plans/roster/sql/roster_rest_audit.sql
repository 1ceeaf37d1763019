WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), held AS (
    SELECT DISTINCT * FROM shift_assignments JOIN timed USING (shift_id)
)
SELECT employee_id, a.shift_id, b.shift_id AS other_shift_id,
       date_diff('minute', least(a.end_ts, b.end_ts), greatest(a.begin_ts, b.begin_ts))
           AS gap_minutes,
       coalesce(a.storage_id = b.storage_id, false) AS same_warehouse
FROM held a JOIN held b USING (employee_id)
WHERE a.shift_id < b.shift_id AND gap_minutes < 480
