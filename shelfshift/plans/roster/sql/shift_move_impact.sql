WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), held AS (
    SELECT DISTINCT * FROM shift_assignments JOIN timed USING (shift_id)
)
SELECT DISTINCT change_id, a.employee_id, o.shift_id AS other_shift_id, c.shift_id,
       CASE WHEN s.begin_ts IS NOT NULL AND s.end_ts IS NOT NULL THEN
           date_diff('minute', least(s.end_ts, o.end_ts), greatest(s.begin_ts, o.begin_ts))
       END AS old_gap,
       date_diff('minute', least(c.end_ts, o.end_ts), greatest(c.begin_ts, o.begin_ts)) AS new_gap
FROM roster_changes c
JOIN shifts s ON s.shift_id = c.shift_id
JOIN shift_assignments a ON a.shift_id = c.shift_id
JOIN held o ON o.employee_id = a.employee_id AND o.shift_id <> c.shift_id
WHERE table_name = 'shifts' AND action = 'update'
  AND c.begin_ts IS NOT NULL AND c.end_ts IS NOT NULL AND new_gap < 480
