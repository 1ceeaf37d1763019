WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), held AS (
    SELECT DISTINCT * FROM shift_assignments JOIN timed USING (shift_id)
), incoming AS (
    SELECT DISTINCT batch_no, employee_id, t.*
    FROM roster_changes c JOIN timed t ON t.shift_id = c.shift_id
    WHERE table_name = 'shift_assignments'
), after_write AS (
    SELECT * FROM incoming
    UNION BY NAME
    SELECT * FROM held h, (SELECT DISTINCT batch_no FROM incoming) b
    WHERE NOT EXISTS (
        SELECT 1 FROM roster_changes c
        WHERE table_name = 'shift_assignments' AND action = 'update' AND c.batch_no = b.batch_no
          AND old_employee_id = h.employee_id AND old_shift_id = h.shift_id)
)
SELECT batch_no, employee_id, i.shift_id, o.shift_id AS other_shift_id,
       date_diff('minute', least(i.end_ts, o.end_ts), greatest(i.begin_ts, o.begin_ts))
           AS gap_minutes
FROM incoming i JOIN after_write o USING (batch_no, employee_id)
WHERE i.shift_id <> o.shift_id AND gap_minutes < 480
