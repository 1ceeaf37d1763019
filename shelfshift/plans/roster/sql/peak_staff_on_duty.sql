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
), staff AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment)::BIGINT AS on_duty
    FROM (SELECT unnest([moment, until]) AS moment, unnest([1, -1]) AS step FROM stretches)
    GROUP BY moment
)
SELECT moment::DATE AS duty_date, on_duty AS peak_staff, moment AS peak_at
FROM staff
WHERE on_duty > 0
QUALIFY row_number() OVER (PARTITION BY duty_date ORDER BY on_duty DESC, moment) = 1
