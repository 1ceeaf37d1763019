WITH own AS (
    SELECT DISTINCT employee_id, shift_id, begin_ts, end_ts
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
)
SELECT e.employee_id, begin_ts, end_ts
FROM employees e JOIN own ON own.employee_id = (SELECT max(employee_id) FROM own)
