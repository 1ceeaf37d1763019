WITH people AS (
    SELECT employee_id, min(employee_id) OVER (PARTITION BY birth_date, list_sort(
               [lower(rtrim(last_name, ' ')), lower(rtrim(first_name, ' '))])) AS kept_id
    FROM employees
    WHERE birth_date IS NOT NULL AND rtrim(last_name, ' ') != '' AND rtrim(first_name, ' ') != ''
), pairs AS (
    SELECT coalesce(kept_id, employee_id) AS person, shift_id, list(employee_id) AS entered_as
    FROM shift_assignments LEFT JOIN people USING (employee_id)
    WHERE employee_id IS NOT NULL AND shift_id IS NOT NULL
    GROUP BY person, shift_id
), timed AS (
    SELECT * FROM pairs JOIN shifts USING (shift_id)
    WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), hidden AS (
    SELECT person, a.shift_id, count(*) AS conflicts
    FROM timed a JOIN timed b USING (person)
    WHERE NOT list_has_any(a.entered_as, b.entered_as)
      AND date_diff('minute', least(a.end_ts, b.end_ts), greatest(a.begin_ts, b.begin_ts)) < 480
    GROUP BY ALL
)
SELECT person AS employee_id, shift_id, NOT list_contains(entered_as, person) AS moved,
       coalesce(conflicts, 0) AS hidden_conflicts
FROM pairs LEFT JOIN hidden USING (person, shift_id)
