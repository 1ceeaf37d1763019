SELECT shift_id, storage_id, begin_ts,
       count(DISTINCT employee_id) AS crew_size,
       count(DISTINCT position_id) AS position_count,
       coalesce(list_sort(list(DISTINCT employee_id) FILTER (employee_id IS NOT NULL)), [])
           AS employee_ids
FROM shifts LEFT JOIN (shift_assignments JOIN employees USING (employee_id)) USING (shift_id)
GROUP BY shift_id, storage_id, begin_ts
