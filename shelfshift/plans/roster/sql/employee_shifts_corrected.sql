SELECT DISTINCT employee_id, shift_id, begin_ts, end_ts
FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
