SELECT employee_id, min(employee_id) OVER same AS first_id, count(*) OVER same AS group_size
FROM (SELECT *, lower(rtrim(last_name, ' ')) AS a, lower(rtrim(first_name, ' ')) AS b
       FROM employees)
WHERE a <> '' AND b <> '' AND birth_date IS NOT NULL
WINDOW same AS (PARTITION BY birth_date, least(a, b), greatest(a, b))
QUALIFY group_size > 1
