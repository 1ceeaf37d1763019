WITH entries AS (
    SELECT change_id, entry.name AS column_name, entry.value AS raw_value, trim(entry.value, ' ')
        AS text
    FROM (SELECT change_id, unnest(literals) AS entry, generate_subscripts(literals, 1) AS place
          FROM master_changes)
    QUALIFY row_number() OVER (PARTITION BY change_id, entry.name ORDER BY place) = 1
), moments AS (
    SELECT *, CASE
        WHEN regexp_full_match(text,
            '[0-9]{8} ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{3})?)?')
         AND text NOT LIKE '0000%'
        THEN try_strptime(text, ['%Y%m%d %H:%M', '%Y%m%d %H:%M:%S', '%Y%m%d %H:%M:%S.%g'])
        END AS exact,
        date_trunc('minute', exact) + to_minutes((millisecond(exact) >= 29999)::INT) AS moment
    FROM entries
)
SELECT change_id, column_name, CASE
    WHEN column_name IN ('weight', 'length', 'height', 'width', 'salary') THEN CASE
        WHEN NOT regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'malformed'
        WHEN coalesce(abs(try_cast(text AS DECIMAL(38, 2))), 99999999) > CASE column_name
            WHEN 'weight' THEN 99999.99 WHEN 'salary' THEN 9999999.99 ELSE 999.99 END
        THEN 'overflow' END
    WHEN column_name IN ('birth_date', 'hire_date') THEN CASE
        WHEN NOT regexp_full_match(text, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') OR text LIKE '0000%'
          OR try_strptime(text, '%Y.%m.%d') IS NULL THEN 'malformed' END
    WHEN column_name IN ('begin_ts', 'end_ts') THEN CASE
        WHEN moment IS NULL THEN 'malformed'
        WHEN moment NOT BETWEEN '1900-01-01 00:00:00' AND '2079-06-06 23:59:00' THEN 'overflow' END
    WHEN column_name = 'storage_address' AND length(rtrim(raw_value, ' ')) > 255 THEN 'too_long'
    WHEN column_name IN ('product_name', 'position_name', 'last_name', 'first_name')
     AND length(rtrim(raw_value, ' ')) > 50 THEN 'too_long'
    END AS problem, raw_value
FROM moments
WHERE raw_value IS NOT NULL AND problem IS NOT NULL
