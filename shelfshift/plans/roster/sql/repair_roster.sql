WITH RECURSIVE booked AS (
    SELECT DISTINCT employee_id, shift_id, begin_ts, end_ts
    FROM shift_assignments JOIN shifts USING (shift_id)
    WHERE employee_id IS NOT NULL AND date_diff('minute', begin_ts, end_ts) BETWEEN 480 AND 1440
), walk(employee_id, shift_id, rested_at) AS (
    SELECT employee_id, NULL::BIGINT, min(begin_ts) FROM booked GROUP BY employee_id
    UNION ALL
    SELECT b.employee_id, first(b.shift_id ORDER BY end_ts, begin_ts DESC, b.shift_id),
           min(end_ts) + INTERVAL 480 MINUTE
    FROM walk JOIN booked b ON b.employee_id = walk.employee_id AND begin_ts >= rested_at
    GROUP BY b.employee_id
)
SELECT employee_id, shift_id, rested_at IS NOT NULL AS kept,
       count(*) FILTER (rested_at IS NULL) OVER (PARTITION BY employee_id) AS withdrawn_count
FROM booked LEFT JOIN walk USING (employee_id, shift_id)
