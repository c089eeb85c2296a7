-- Per delivered file: header, empty, accepted and rejected line counts.
WITH cleaned AS (
    SELECT line_id, file_name, line_no, line,
           CASE WHEN starts_with(t1, chr(65279)) THEN substr(t1, 2) ELSE t1 END AS t
    FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t1
          FROM feed_lines)
),
kinds AS (
    SELECT *, CASE WHEN t = '' THEN 'empty' WHEN t = 'unique_identifier,airline_code,departure_airport,arrival_airport,local_departure,local_actual_departure,local_arrival,local_actual_arrival,delay_mins,arrival_status,created_at,updated_at,status,departure_delay,arrival_delay' THEN 'header' ELSE 'data' END AS kind
    FROM cleaned
),
cuts AS (
    SELECT *,
           CASE WHEN kind <> 'data' THEN NULL
                WHEN position('"' IN t) = 0 THEN string_split(t, ',')
                ELSE list_transform(
                    range(1, len(b)),
                    lambda j: substr(t, b[j] + 1, b[j + 1] - b[j] - 1))
           END AS raw_fields
    FROM (SELECT *,
                 list_concat([0],
                     list_filter(range(1, length(t) + 1),
                         lambda i: substr(t, i, 1) = ','
                              AND (length(substr(t, i + 1)) - length(replace(substr(t, i + 1), '"', ''))) % 2 = 0),
                     [length(t) + 1]) AS b
          FROM kinds)
),
fielded AS (
    SELECT *, list_transform(raw_fields, lambda f:
               CASE WHEN length(trim(f, ' ')) >= 2 AND starts_with(trim(f, ' '), '"') AND ends_with(trim(f, ' '), '"')
                    THEN substr(trim(f, ' '), 2, length(trim(f, ' ')) - 2) ELSE trim(f, ' ') END) AS f
    FROM cuts
),
checked AS (
    SELECT *,
           CASE WHEN kind <> 'data' THEN NULL
                WHEN len(f) <> 15 THEN 'field_count'
                WHEN len(list_filter([f[5], f[6], f[7], f[8], f[11], f[12]], lambda v: v <> ''
                        AND NOT (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                 AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL))) > 0 THEN 'bad_time'
                WHEN len(list_filter([f[9], f[14], f[15]], lambda v: v <> ''
                        AND NOT (regexp_full_match(v, '[+-]?\d+') AND TRY_CAST(v AS INTEGER) IS NOT NULL))) > 0
                    THEN 'bad_integer'
           END AS reason
    FROM fielded
)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS headers,
       CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty_lines,
       CAST(count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM checked GROUP BY file_name
