SELECT DISTINCT employee_id, shift_id, begin_ts::DATE AS work_date,
       coalesce(work_date < hire_date, false) AS before_hire,
       coalesce(work_date < make_date(year(birth_date) + 18, month(birth_date), 1)
                            + (day(birth_date) - 1)::INT, false) AS underage
FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
WHERE before_hire OR underage
