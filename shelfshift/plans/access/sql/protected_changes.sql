WITH barred AS (
    SELECT DISTINCT m.principal, d.column_name
    FROM access_policy m JOIN access_policy d USING (role_name)
    WHERE m.entry_kind = 'member' AND d.entry_kind = 'deny' AND d.action = 'update'
      AND d.object_name = 'employees' AND d.column_name IN ('birth_date', 'hire_date')
), edits AS (
    SELECT *, list_filter(literals, lambda e: e.name = column_name)[1] AS entry
    FROM master_changes JOIN barred USING (principal)
    WHERE table_name = 'employees' AND action = 'update'
)
SELECT DISTINCT change_id, column_name, employee_id, principal,
       if(column_name = 'birth_date', birth_date, hire_date) AS old_value,
       CASE WHEN regexp_full_match(entry.value, ' *[0-9]{4}\.[0-9]{2}\.[0-9]{2} *')
             AND trim(entry.value, ' ') NOT LIKE '0000%'
            THEN try_strptime(trim(entry.value, ' '), '%Y.%m.%d')::DATE END AS new_value
FROM edits JOIN employees USING (employee_id)
WHERE entry.name IS NOT NULL AND old_value IS DISTINCT FROM new_value
