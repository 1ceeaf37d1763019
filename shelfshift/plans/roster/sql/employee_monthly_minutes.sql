WITH worked AS (
    SELECT DISTINCT employee_id, position_id, shift_id, storage_id, begin_ts, end_ts
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
    WHERE date_diff('minute', begin_ts, end_ts) BETWEEN 480 AND 1440
), edges AS (
    SELECT employee_id, unnest([begin_ts, end_ts]) AS moment, unnest([1, -1]) AS step FROM worked
    UNION ALL
    SELECT employee_id, date_trunc('day', end_ts), 0 FROM worked
), stretches AS (
    SELECT employee_id, moment, lead(moment) OVER person AS until, sum(sum(step)) OVER person
        AS depth
    FROM edges
    GROUP BY employee_id, moment
    WINDOW person AS (PARTITION BY employee_id ORDER BY moment)
    QUALIFY depth > 0
), minutes AS (
    SELECT employee_id, date_trunc('month', moment)::DATE AS month_start,
           sum(depth * date_diff('minute', moment, until))::BIGINT AS booked_minutes,
           sum(date_diff('minute', moment, until))::BIGINT AS worked_minutes
    FROM stretches
    GROUP BY ALL
)
SELECT employee_id, month_start, count(*) AS shift_count, booked_minutes, worked_minutes
FROM minutes JOIN worked USING (employee_id)
WHERE begin_ts < month_start + INTERVAL 1 MONTH AND end_ts > month_start
GROUP BY ALL
