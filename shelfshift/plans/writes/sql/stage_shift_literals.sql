WITH entries AS (
    SELECT DISTINCT change_id, storage_id, bound,
           trim(list_filter(literals, lambda e: e.name = bound)[1].value, ' ') AS text
    FROM (SELECT *, unnest(['begin_ts', 'end_ts']) AS bound FROM master_changes)
    WHERE table_name = 'shifts' AND action = 'insert'
), moments AS (
    SELECT *, CASE
        WHEN regexp_full_match(text,
            '[0-9]{8} ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{3})?)?')
         AND text NOT LIKE '0000%'
        THEN try_strptime(text, ['%Y%m%d %H:%M', '%Y%m%d %H:%M:%S', '%Y%m%d %H:%M:%S.%g'])
        END AS exact,
        date_trunc('minute', exact) + to_minutes((millisecond(exact) >= 29999)::INT) AS moment
    FROM entries
), bounds AS (
    SELECT change_id, storage_id,
           max(moment) FILTER (fits AND bound = 'begin_ts') AS begin_ts,
           max(moment) FILTER (fits AND bound = 'end_ts') AS end_ts
    FROM (SELECT *, moment BETWEEN '1900-01-01 00:00:00' AND '2079-06-06 23:59:00' AS fits
        FROM moments)
    GROUP BY ALL
)
SELECT change_id, storage_id, begin_ts, end_ts, date_diff('minute', begin_ts, end_ts) AS minutes,
       CASE WHEN minutes IS NULL THEN 'bad_time'
            WHEN minutes NOT BETWEEN 480 AND 1440 THEN 'bad_length'
            WHEN storage_id IN (SELECT storage_id FROM warehouses) THEN 'ok' ELSE 'bad_warehouse'
       END AS status
FROM bounds
