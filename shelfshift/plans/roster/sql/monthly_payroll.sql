WITH days AS (
    SELECT unnest(range(DATE '2023-11-01', DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS day
), transfers AS (
    SELECT employee_id, position_id AS new_position, changed_at, change_id
    FROM master_changes SEMI JOIN job_positions USING (position_id)
    WHERE table_name = 'employees' AND action = 'update'
), entries AS (
    SELECT position_id, changed_at, change_id,
           list_filter(literals, lambda e: e.name = 'salary')[1] AS entry
    FROM master_changes WHERE table_name = 'job_positions' AND action = 'update'
), raises AS (
    SELECT *, CASE WHEN regexp_full_match(entry.value, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                   THEN try_cast(entry.value AS DECIMAL(38, 2)) END AS amount
    FROM entries
    WHERE entry.name IS NOT NULL AND (entry.value IS NULL OR amount BETWEEN 10000 AND 200000)
), salaries AS (
    SELECT p.position_id, day,
           coalesce(arg_max([amount], (changed_at, change_id)) FILTER (changed_at::DATE <= day),
                    [salary])[1] AS in_force
    FROM job_positions p CROSS JOIN days LEFT JOIN raises USING (position_id)
    GROUP BY p.position_id, salary, day
), postings AS (
    SELECT employee_id, day,
           coalesce(arg_max(new_position, (changed_at, change_id)) FILTER (changed_at::DATE <= day),
                    e.position_id) AS position_id
    FROM employees e JOIN days ON day >= hire_date LEFT JOIN transfers USING (employee_id)
    GROUP BY employee_id, e.position_id, day
), months AS (
    SELECT employee_id, date_trunc('month', day)::DATE AS month_start,
           arg_max([position_id], day)[1] AS position_id, count(*)::INT AS paid_days,
           coalesce(sum((in_force * 100)::BIGINT), 0) AS cents, day(max(day)) AS length
    FROM postings LEFT JOIN salaries USING (position_id, day)
    GROUP BY employee_id, month_start
)
SELECT employee_id, month_start, position_id, paid_days,
       ((sign(cents) * ((2 * abs(cents) + length) // (2 * length)))::BIGINT * 0.01)::DECIMAL(9, 2)
           AS pay
FROM months
