WITH entries AS (
    SELECT DISTINCT change_id, statement_id, position_id, (statement_id, change_id) AS place,
           list_filter(literals, lambda e: e.name = 'position_name')[1] AS title,
           list_filter(literals, lambda e: e.name = 'salary')[1] AS pay
    FROM master_changes SEMI JOIN job_positions USING (position_id)
    WHERE table_name = 'job_positions' AND action = 'update'
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(pay.value, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN try_cast(pay.value AS DECIMAL(38, 2)) END AS amount
    FROM entries
), bad AS (
    SELECT statement_id FROM typed
    WHERE length(rtrim(title.value, ' ')) NOT BETWEEN 1 AND 50
       OR pay.value IS NOT NULL AND coalesce(amount, 0) NOT BETWEEN 10000 AND 200000
), net AS (
    SELECT position_id, count(*) AS update_count,
           arg_max([title.value], place) FILTER (title.name IS NOT NULL) AS new_name,
           arg_max([amount], place) FILTER (pay.name IS NOT NULL) AS new_salary
    FROM typed ANTI JOIN bad USING (statement_id)
    GROUP BY position_id
)
SELECT position_id, coalesce(new_name, [position_name])[1] AS position_name,
       coalesce(new_salary, [salary])[1]::DECIMAL(9, 2) AS salary,
       coalesce(update_count, 0) AS update_count
FROM job_positions LEFT JOIN net USING (position_id)
