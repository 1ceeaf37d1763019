WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), held AS (
    SELECT DISTINCT * FROM shift_assignments JOIN timed USING (shift_id)
), written AS (
    SELECT * FROM roster_changes
    WHERE table_name = 'shifts' AND begin_ts IS NOT NULL AND end_ts IS NOT NULL
), violations AS (
    SELECT i.change_id, 51001 AS code
    FROM written i JOIN written o USING (statement_id, storage_id)
    WHERE i.shift_id <> o.shift_id
      AND (i.begin_ts BETWEEN o.begin_ts AND o.end_ts OR i.end_ts BETWEEN o.begin_ts AND o.end_ts)
    UNION
    SELECT i.change_id, 51001
    FROM written i JOIN timed o USING (storage_id)
    WHERE i.shift_id <> o.shift_id
      AND (i.begin_ts BETWEEN o.begin_ts AND o.end_ts OR i.end_ts BETWEEN o.begin_ts AND o.end_ts)
      AND NOT EXISTS (
          SELECT 1 FROM roster_changes c
          WHERE c.table_name = 'shifts' AND c.statement_id = i.statement_id
            AND c.shift_id = o.shift_id)
    UNION
    SELECT change_id, 51002
    FROM roster_changes c
    JOIN timed i ON i.shift_id = c.shift_id
    JOIN held o ON o.employee_id = c.employee_id
    WHERE table_name = 'shift_assignments'
      AND (abs(date_diff('minute', o.end_ts, i.begin_ts)) <= 479
           OR abs(date_diff('minute', i.end_ts, o.begin_ts)) <= 479)
)
SELECT statement_id, count(*) AS row_count, count(code) AS violation_count, min(code) AS code
FROM (SELECT DISTINCT change_id, statement_id FROM roster_changes)
LEFT JOIN violations USING (change_id)
GROUP BY statement_id
