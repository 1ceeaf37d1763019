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
), judged AS (
    SELECT q.*, CASE
        WHEN bool_or(r.denies AND (r.column_name IS NULL OR r.column_name = q.column_name))
        THEN 'denied' WHEN bool_or(r.grants) THEN 'granted' ELSE 'no_grant' END AS reason
    FROM access_requests q
    LEFT JOIN rules r
      ON r.principal = q.principal AND r.object_name = q.object_name AND r.action = q.action
    GROUP BY ALL
)
SELECT request_id, principal, action, object_name, column_name, reason = 'granted' AS allowed,
       reason
FROM judged
