SELECT shift_id, row_number() OVER (ORDER BY end_ts DESC NULLS LAST, shift_id) AS row_no,
       begin_ts, end_ts, storage_id
FROM shifts
QUALIFY row_no BETWEEN 101 AND 200
