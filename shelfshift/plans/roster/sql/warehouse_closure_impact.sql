WITH workplaces AS (
    SELECT employee_id, storage_id, count(*) OVER (PARTITION BY employee_id) AS places
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
    JOIN warehouses USING (storage_id)
    GROUP BY employee_id, storage_id
)
SELECT storage_id,
       (SELECT count(*) FROM stock_levels l WHERE l.storage_id = w.storage_id) AS stock_rows,
       (SELECT count(*) FROM shifts s WHERE s.storage_id = w.storage_id) AS shift_rows,
       (SELECT count(*) FROM shift_assignments JOIN shifts s USING (shift_id)
        WHERE s.storage_id = w.storage_id) AS assignment_rows,
       (SELECT count(*) FROM workplaces p WHERE p.storage_id = w.storage_id) AS employee_count,
       (SELECT count(*) FROM workplaces p WHERE p.storage_id = w.storage_id AND places = 1)
           AS stranded_count
FROM warehouses w
