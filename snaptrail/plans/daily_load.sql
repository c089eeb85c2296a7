-- Latest state of every flight over the stored history and the accepted rows of the delivered files.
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
,
accepted AS (
SELECT nullif(f[1], '') AS unique_identifier, nullif(f[2], '') AS airline_code,
       nullif(f[3], '') AS departure_airport, nullif(f[4], '') AS arrival_airport,
       CAST(nullif(f[5], '') AS TIMESTAMP) AS local_departure,
       CAST(nullif(f[6], '') AS TIMESTAMP) AS local_actual_departure,
       CAST(nullif(f[7], '') AS TIMESTAMP) AS local_arrival,
       CAST(nullif(f[8], '') AS TIMESTAMP) AS local_actual_arrival,
       CAST(nullif(f[9], '') AS INTEGER) AS delay_mins, nullif(f[10], '') AS arrival_status,
       CAST(nullif(f[11], '') AS TIMESTAMP) AS created_at, CAST(nullif(f[12], '') AS TIMESTAMP) AS updated_at,
       nullif(f[13], '') AS status, CAST(nullif(f[14], '') AS INTEGER) AS departure_delay,
       CAST(nullif(f[15], '') AS INTEGER) AS arrival_delay,
       file_name, CAST(line_no AS INTEGER) AS line_no
FROM checked WHERE kind = 'data' AND reason IS NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY unique_identifier
        ORDER BY updated_at DESC NULLS FIRST, airline_code DESC NULLS FIRST,
                 departure_airport DESC NULLS FIRST, arrival_airport DESC NULLS FIRST,
                 local_departure DESC NULLS FIRST, local_actual_departure DESC NULLS FIRST,
                 local_arrival DESC NULLS FIRST, local_actual_arrival DESC NULLS FIRST,
                 delay_mins DESC NULLS FIRST, arrival_status DESC NULLS FIRST,
                 created_at DESC NULLS FIRST, status DESC NULLS FIRST,
                 departure_delay DESC NULLS FIRST, arrival_delay DESC NULLS FIRST) AS rn
    FROM (SELECT * FROM flight_snapshots UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM accepted)
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT * FROM latest
