WITH worked AS (
    SELECT DISTINCT employee_id, position_id, shift_id, storage_id, begin_ts, end_ts
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
    WHERE date_diff('minute', begin_ts, end_ts) BETWEEN 480 AND 1440
), shares AS (
    SELECT employee_id, storage_id, date_trunc('month', begin_ts)::DATE AS month_start,
           date_diff('minute', begin_ts, end_ts) AS minutes,
           coalesce(salary, 0)::DOUBLE * minutes
               / sum(minutes) OVER (PARTITION BY employee_id, month_start) AS cost
    FROM worked JOIN warehouses USING (storage_id) LEFT JOIN job_positions USING (position_id)
)
SELECT storage_id, month_start, count(DISTINCT employee_id) AS employee_count,
       sum(minutes)::BIGINT AS staff_minutes, sum(cost) AS labour_cost
FROM shares
GROUP BY ALL
