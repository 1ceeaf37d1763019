WITH typed AS (
    SELECT DISTINCT change_id, statement_id,
           list_filter(literals, lambda e: e.name = 'position_name')[1].value AS position_name,
           trim(list_filter(literals, lambda e: e.name = 'salary')[1].value, ' ') AS salary_text,
           CASE WHEN regexp_full_match(salary_text, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN try_cast(salary_text AS DECIMAL(38, 2)) END AS salary
    FROM master_changes WHERE table_name = 'job_positions' AND action = 'insert'
), bad AS (
    SELECT statement_id FROM typed
    WHERE length(rtrim(position_name, ' ')) NOT BETWEEN 1 AND 50
       OR salary_text IS NOT NULL AND coalesce(salary, 0) NOT BETWEEN 10000 AND 200000
)
SELECT change_id,
       (SELECT coalesce(max(position_id), 0) FROM job_positions)
           + row_number() OVER (ORDER BY statement_id, change_id) AS position_id,
       position_name, salary::DECIMAL(9, 2) AS salary
FROM typed ANTI JOIN bad USING (statement_id)
