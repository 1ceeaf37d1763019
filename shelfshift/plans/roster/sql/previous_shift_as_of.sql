SELECT request_id, q.employee_id, shift_id, end_ts,
       date_diff('minute', end_ts, date_trunc('minute', requested_at)) AS rested_minutes
FROM access_requests q
LEFT JOIN (SELECT * FROM shift_assignments JOIN shifts USING (shift_id)) h
  ON h.employee_id = q.employee_id AND end_ts <= requested_at
WHERE object_name = 'latest_shift_end'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_ts DESC, shift_id DESC) = 1
