WITH entries AS (
    SELECT DISTINCT change_id, statement_id, employee_id, position_id,
           list_filter(literals, lambda e: e.name = 'last_name')[1] AS last,
           list_filter(literals, lambda e: e.name = 'first_name')[1] AS first,
           list_filter(literals, lambda e: e.name = 'birth_date')[1] AS birth,
           list_filter(literals, lambda e: e.name = 'hire_date')[1] AS hire
    FROM master_changes
    WHERE table_name = 'employees' AND action = 'insert'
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
    WHERE (length(rtrim(last.value, ' ')) BETWEEN 1 AND 50
           AND length(rtrim(first.value, ' ')) BETWEEN 1 AND 50
           AND born <= '2006-02-01' AND (hire.name IS NULL OR hired IS NOT NULL)
           AND position_id IN (SELECT position_id FROM job_positions)) IS NOT TRUE
)
SELECT change_id,
       (SELECT coalesce(max(employee_id), 0) FROM employees)
           + row_number() OVER (ORDER BY statement_id, change_id) AS employee_id,
       last.value AS last_name, first.value AS first_name, born AS birth_date,
       coalesce(hired, DATE '2024-02-01') AS hire_date, position_id
FROM typed ANTI JOIN bad USING (statement_id)
