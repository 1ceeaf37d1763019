WITH last_shifts AS (
    SELECT shift_id
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
    QUALIFY end_ts = max(end_ts) OVER (PARTITION BY employee_id)
)
SELECT shift_id,
       CASE WHEN (begin_ts <= TIMESTAMP '2024-01-31 16:00:00'
                  AND end_ts <= TIMESTAMP '2024-01-31 16:00:00') IS NOT TRUE THEN 'live'
            WHEN shift_id IN (FROM last_shifts) THEN 'latest'
            ELSE 'archived' END AS status,
       (SELECT count(*) FROM shift_assignments a WHERE a.shift_id = shifts.shift_id)
           AS assignment_count
FROM shifts
