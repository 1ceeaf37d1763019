WITH timed AS (
    SELECT * FROM shifts WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL
)
SELECT a.shift_id, b.shift_id AS other_shift_id, storage_id,
       -date_diff('minute', least(a.end_ts, b.end_ts), greatest(a.begin_ts, b.begin_ts))
           AS overlap_minutes
FROM timed a JOIN timed b USING (storage_id)
WHERE a.shift_id < b.shift_id AND overlap_minutes >= 0
