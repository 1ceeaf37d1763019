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
), changes AS (
    SELECT *, 'stock_changes' AS feed, 'stock_levels' AS table_name FROM stock_changes
    UNION ALL BY NAME
    SELECT *, 'roster_changes' AS feed FROM roster_changes
    UNION ALL BY NAME
    SELECT *, 'master_changes' AS feed, list_transform(literals, lambda e: e.name) AS listed
    FROM master_changes
), judged AS (
    SELECT feed, statement_id, change_id,
           bool_or(grants) IS NOT TRUE
           OR bool_or(denies AND (column_name IS NULL
               OR list_contains(listed, column_name))) IS TRUE
               AS refused
    FROM changes c
    LEFT JOIN rules r
      ON r.principal = c.principal AND r.object_name = c.table_name AND r.action = c.action
    GROUP BY ALL
)
SELECT feed, statement_id, count(*) AS row_count, count(*) FILTER (refused) AS refused_count,
       refused_count = 0 AS allowed
FROM judged
GROUP BY feed, statement_id
