WITH entries AS (
    SELECT DISTINCT change_id, statement_id, employee_id, position_id,
           list_filter(literals, lambda e: e.name = 'last_name')[1] AS last,
           list_filter(literals, lambda e: e.name = 'first_name')[1] AS first,
           list_filter(literals, lambda e: e.name = 'birth_date')[1] AS birth,
           list_filter(literals, lambda e: e.name = 'hire_date')[1] AS hire
    FROM master_changes SEMI JOIN employees USING (employee_id)
    WHERE table_name = 'employees' AND action = 'update'
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(birth.value, ' *[0-9]{4}\.[0-9]{2}\.[0-9]{2} *')
                 AND trim(birth.value, ' ') NOT LIKE '0000%'
                THEN try_strptime(trim(birth.value, ' '), '%Y.%m.%d')::DATE END AS born,
           CASE WHEN regexp_full_match(hire.value, ' *[0-9]{4}\.[0-9]{2}\.[0-9]{2} *')
                 AND trim(hire.value, ' ') NOT LIKE '0000%'
                THEN try_strptime(trim(hire.value, ' '), '%Y.%m.%d')::DATE END AS hired
    FROM entries
), bad AS (
    SELECT statement_id FROM typed
    WHERE last.name IS NOT NULL AND coalesce(length(rtrim(last.value, ' ')), 0) NOT BETWEEN 1 AND 50
       OR first.name IS NOT NULL
          AND coalesce(length(rtrim(first.value, ' ')), 0) NOT BETWEEN 1 AND 50
       OR birth.name IS NOT NULL AND (born IS NULL OR born > '2006-02-01')
       OR hire.name IS NOT NULL AND hired IS NULL
       OR position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM job_positions)
), accepted AS (
    SELECT *, (statement_id, change_id) AS place FROM typed ANTI JOIN bad USING (statement_id)
)
SELECT employee_id,
       coalesce(arg_max(last.value, place), last_name) AS last_name,
       coalesce(arg_max(first.value, place), first_name) AS first_name,
       coalesce(arg_max(born, place), birth_date) AS birth_date,
       coalesce(arg_max(hired, place), hire_date) AS hire_date,
       coalesce(arg_max(a.position_id, place), e.position_id) AS position_id,
       count(change_id) AS update_count
FROM employees e LEFT JOIN accepted a USING (employee_id)
GROUP BY employee_id, e.last_name, e.first_name, e.birth_date, e.hire_date, e.position_id
