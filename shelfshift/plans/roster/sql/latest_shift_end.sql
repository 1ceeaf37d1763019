SELECT employee_id, max(end_ts) AS end_ts
FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
GROUP BY employee_id
