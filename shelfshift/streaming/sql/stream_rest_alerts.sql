WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), proposed AS (
    SELECT employee_id, shift_id FROM roster_changes
    WHERE table_name = 'shift_assignments' AND action = 'insert'
)
SELECT DISTINCT employee_id,
       least(a.shift_id, b.shift_id) AS shift_id, greatest(a.shift_id, b.shift_id)
           AS other_shift_id,
       date_diff('minute', least(a.end_ts, b.end_ts), greatest(a.begin_ts, b.begin_ts))
           AS gap_minutes
FROM (FROM proposed JOIN timed USING (shift_id)) a
JOIN (FROM (FROM proposed UNION FROM shift_assignments) JOIN timed USING (shift_id)) b
    USING (employee_id)
WHERE a.shift_id <> b.shift_id AND gap_minutes < 480
