WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), held AS (
    SELECT DISTINCT * FROM shift_assignments JOIN timed USING (shift_id)
), incoming AS (
    SELECT DISTINCT batch_no, employee_id, t.*
    FROM roster_changes c JOIN timed t ON t.shift_id = c.shift_id
    WHERE table_name = 'shift_assignments'
)
SELECT batch_no, employee_id, i.shift_id, o.shift_id AS other_shift_id,
       date_diff('minute', least(i.end_ts, o.end_ts), greatest(i.begin_ts, o.begin_ts))
           AS gap_minutes
FROM incoming i JOIN held o USING (employee_id)
WHERE abs(date_diff('minute', o.end_ts, i.begin_ts)) <= 479
   OR abs(date_diff('minute', i.end_ts, o.begin_ts)) <= 479
