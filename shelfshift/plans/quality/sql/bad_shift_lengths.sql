SELECT shift_id, date_diff('minute', begin_ts, end_ts) AS minutes
FROM shifts
WHERE minutes NOT BETWEEN 480 AND 1440
