WITH rules AS (
    SELECT m.principal, o.object_name, r.action, r.column_name, r.entry_kind = 'deny' AS denies,
           r.entry_kind = 'grant' AND r.column_name IS NULL AND CASE o.object_kind
               WHEN 'table' THEN r.action IN ('select', 'insert', 'update', 'delete')
               WHEN 'table_function' THEN r.action = 'select'
               WHEN 'scalar_function' THEN r.action = 'execute' END AS grants
    FROM access_policy r
    JOIN access_policy m ON m.entry_kind = 'member' AND m.role_name = r.role_name
    JOIN access_policy o ON o.entry_kind = 'object'
     AND (o.object_name = r.object_name OR r.object_name IS NULL AND o.schema_name = r.schema_name)
    WHERE r.entry_kind IN ('grant', 'deny')
      AND m.principal IS NOT NULL AND o.object_name IS NOT NULL
), holds AS (
    SELECT principal, object_name, action FROM rules WHERE grants
    EXCEPT
    SELECT principal, object_name, action FROM rules WHERE denies AND column_name IS NULL
)
SELECT principal, object_name, action, max(requested_at) AS last_used_at
FROM holds LEFT JOIN access_requests USING (principal, object_name, action)
GROUP BY ALL
HAVING last_used_at IS NULL OR last_used_at < '2024-01-02'
