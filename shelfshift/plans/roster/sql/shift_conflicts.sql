WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
), incoming AS (
    SELECT DISTINCT change_id, batch_no, shift_id, storage_id, begin_ts, end_ts
    FROM roster_changes
    WHERE table_name = 'shifts' AND shift_id IS NOT NULL AND storage_id IS NOT NULL
      AND begin_ts IS NOT NULL AND end_ts IS NOT NULL
), after_write AS (
    SELECT * EXCLUDE (change_id) FROM incoming
    UNION ALL BY NAME
    SELECT * FROM (SELECT * FROM timed, (SELECT DISTINCT batch_no FROM incoming))
    ANTI JOIN incoming USING (batch_no, shift_id)
)
SELECT DISTINCT change_id, o.shift_id AS other_shift_id, batch_no, i.shift_id, storage_id
FROM incoming i JOIN after_write o USING (batch_no, storage_id)
WHERE i.shift_id <> o.shift_id
  AND (i.begin_ts BETWEEN o.begin_ts AND o.end_ts OR i.end_ts BETWEEN o.begin_ts AND o.end_ts)
