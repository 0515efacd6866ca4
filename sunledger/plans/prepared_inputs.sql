-- The input tables, parsed once for all the statements beside the queries (DuckDB dialect).
WITH RECURSIVE
csv_lines AS (
    SELECT *,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
           ) AS fields
    FROM (
        SELECT 'readings' AS kind, file_id, line_no, delivered_at, raw_line FROM reading_lines
        UNION ALL BY NAME
        SELECT 'release' AS kind, line_no, raw_line FROM cancer_lines
    )
    QUALIFY line_no > min(line_no) OVER (PARTITION BY kind, file_id)
),
delivered_text AS (
    SELECT file_id, line_no, delivered_at,
           fields[1] AS ts, fields[2] AS lat, fields[3] AS lon, fields[4] AS uv_index
    FROM csv_lines
    WHERE kind = 'readings' AND len(fields) = 4
),
release_text AS (
    SELECT line_no, fields[1] AS data_type, fields[2] AS cancer_group, fields[3] AS stat_year,
           fields[4] AS sex, fields[5] AS territory, fields[6] AS case_count,
           fields[7] AS age_standardised_rate, fields[8] AS icd10_codes
    FROM csv_lines
    WHERE kind = 'release' AND len(fields) = 8
),
parsed_readings AS (
    SELECT source, file_id, line_no, delivered_at, ts, uv_index AS uv_text,
           [ts, lat, lon, uv_index] AS as_written,
           CASE WHEN regexp_full_match(COLUMNS('^(lat|lon|uv_index)$'),
                                       '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(try_cast(COLUMNS('^(lat|lon|uv_index)$') AS DOUBLE))
                THEN try_cast(COLUMNS('^(lat|lon|uv_index)$') AS DOUBLE) END AS '\1',
           try_cast(regexp_extract(ts, '^\s*(\d{4}-\d\d-\d\d)([ T]|\s*$)', 1) AS DATE) AS day,
           day + try_cast(
               regexp_extract(ts, '^\s*.{10}[ T](([01]\d|2[0-3]):[0-5]\d:[0-5]\d)', 1) AS TIME
           ) AS read_at
    FROM (
        SELECT 'archive' AS source, * FROM uv_readings
        UNION ALL BY NAME
        SELECT 'delivery' AS source, * FROM delivered_text
    )
),
placed_readings AS (
    SELECT parsed_readings.*, year(day)::INT AS year, month(day)::INT AS month,
           coalesce(territory, 'Northern Territory') AS territory
    FROM parsed_readings LEFT JOIN territory_sites USING (lat, lon)
),
all_readings AS (FROM placed_readings WHERE source = 'archive'),
readings AS (FROM all_readings WHERE day IS NOT NULL),
delivered AS (FROM placed_readings WHERE source = 'delivery' AND day IS NOT NULL),
usable AS (FROM readings WHERE lat IS NOT NULL AND lon IS NOT NULL AND uv_index >= 0),
points AS (
    SELECT lat, lon, territory, day, read_at, max(uv_index) AS uv_index
    FROM usable WHERE read_at IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT *, lag(read_at) OVER station AS before_at, lag(uv_index) OVER station AS before_uv,
           lead(read_at) OVER station AS after_at, lead(uv_index) OVER station AS after_uv,
           date_diff('second', before_at, read_at) AS step_s
    FROM points
    WINDOW station AS (PARTITION BY lat, lon ORDER BY read_at)
),
peaks AS (SELECT lat, lon, year, month, day, max(uv_index) AS peak FROM usable GROUP BY ALL),
district_exposure AS (
    SELECT district, year, count(*) AS n_station_days, avg(peak) AS avg_peak, max(peak) AS max_uv
    FROM peaks JOIN stations USING (lat, lon)
    WHERE district IS NOT NULL GROUP BY ALL
),
station_pairs AS (
    SELECT a.station_id, b.station_id AS other_id
    FROM stations a JOIN stations b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE a.station_id != b.station_id
      AND 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 10
),
parsed_statistics AS (
    SELECT level, line_no, area, data_type, cancer_group, sex,
           if(regexp_full_match(stat_year, '\s*\d+\s*'), try_cast(stat_year AS INT), NULL) AS year,
           CASE WHEN regexp_full_match(COLUMNS('^(case_count|rate)$'),
                                       '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(try_cast(COLUMNS('^(case_count|rate)$') AS DOUBLE))
                THEN try_cast(COLUMNS('^(case_count|rate)$') AS DOUBLE) END AS '\1'
    FROM (
        SELECT *, age_standardised_rate AS rate
        FROM (
            SELECT 'territory' AS level, territory AS area, * FROM cancer_stats
            UNION ALL BY NAME
            SELECT 'district' AS level, district AS area, * FROM district_stats
            UNION ALL BY NAME
            SELECT 'release' AS level, territory AS area, * FROM release_text
        )
    )
),
statistics AS (SELECT * EXCLUDE (line_no) FROM parsed_statistics WHERE level != 'release'),
melanoma AS (
    FROM parsed_statistics WHERE cancer_group = 'Melanoma of the skin' AND sex = 'Persons'
),
area_cohort AS (
    SELECT level, area, year, case_count, data_type
    FROM melanoma WHERE level != 'release' AND year IN (2014, 2015)
),
cohort AS (
    SELECT area AS territory, year, case_count, data_type
    FROM area_cohort WHERE level = 'territory' AND data_type IN ('Incidence', 'Mortality')
),
territory_years AS (
    SELECT territory, year, count(*) AS n_readings, max(uv_index) AS max_uv, avg(uv_index) AS avg_uv
    FROM readings GROUP BY ALL
),
exposure_and_outcome AS (
    SELECT *, rank() OVER (PARTITION BY data_type ORDER BY case_count DESC NULLS LAST)::INT
              AS count_rank
    FROM territory_years JOIN cohort USING (territory, year)
),
message_tokens AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           try(decode(msg_key)) AS observed_at,
           regexp_extract_all(try(decode(msg_value)), '[^ \t\n\v\f\r]+') AS tokens,
           tokens[1] AS uv_index, tokens[2] AS uv_max_at, tokens[3] AS uv_max, tokens[4] AS city
    FROM uv_messages
),
messages AS (
    SELECT msg_partition, msg_offset, arrived_at, len(tokens) AS n_tokens, city,
           CASE WHEN regexp_full_match(COLUMNS('^(uv_index|uv_max)$'),
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(COLUMNS('^(uv_index|uv_max)$') AS DOUBLE))
                THEN try_cast(COLUMNS('^(uv_index|uv_max)$') AS DOUBLE) END AS '\1',
           CASE WHEN regexp_full_match(COLUMNS('^(observed_at|uv_max_at)$'),
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{3})?)?Z')
                THEN try_cast(rtrim(COLUMNS('^(observed_at|uv_max_at)$'), 'Z') AS TIMESTAMP)
                END AS '\1'
    FROM message_tokens
),
observations AS (FROM messages WHERE n_tokens >= 4),
timed AS (
    SELECT *, time_bucket(INTERVAL 21 SECOND, observed_at, TIMESTAMP '1970-01-01') AS window_start
    FROM observations WHERE observed_at IS NOT NULL
),
bands(band, low, high, advice) AS (
    VALUES (0, NULL, NULL, 'Safe'),
           (1, 0, 2, 'Wear sunglasses'),
           (2, 2, 4, 'Wear sunglasses, cover head and body and use low SPF sunscreen'),
           (3, 4, 6, 'Cover head and body, use high SPF sunscreen, limit sun from 11am-5am'),
           (4, 6, 8, 'Cover head and body, use high SPF sunscreen, avoid sun from 11am-5am')
),
-- Join a mean to this by round(mean, 9) BETWEEN lowest AND highest.
band_ranges AS (
    SELECT band, advice,
           coalesce(low + 1e-10, 0) AS lowest, coalesce(high - 1e-10, 0) AS highest
    FROM bands
),
city_windows AS (
    SELECT city, window_start, avg_uv, coalesce(band, -1) AS band
    FROM (SELECT city, window_start, avg(uv_index) AS avg_uv FROM timed GROUP BY ALL)
    LEFT JOIN band_ranges ON round(avg_uv, 9) BETWEEN lowest AND highest
),
-- Six micro-batches with equal shares of the observations, in their order of arrival.
replayed AS (
    SELECT *, (row_number() OVER (ORDER BY arrived_at, msg_partition, msg_offset) - 1)
              * least(6, count(*) OVER ()) // count(*) OVER () AS batch_id
    FROM observations
),
batch_advice AS (
    SELECT batch_id, avg_uv, coalesce(advice, 'Unknown') AS advice
    FROM (
        SELECT batch_id, avg(uv_index) AS avg_uv
        FROM (SELECT batch_id, uv_index FROM replayed UNION ALL SELECT 0, NULL) GROUP BY ALL
    )
    LEFT JOIN band_ranges ON round(avg_uv, 9) BETWEEN lowest AND highest
),
overall_advice AS (
    SELECT n_messages, avg_uv, coalesce(advice, 'Unknown') AS advice
    FROM (SELECT count(*) AS n_messages, avg(uv_index) AS avg_uv FROM observations)
    LEFT JOIN band_ranges ON round(avg_uv, 9) BETWEEN lowest AND highest
),
responses AS (
    SELECT response_id, city, make_timestamp(epoch_us(requested_at)) AS requested_at, http_status,
           strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m-%dT%H:%M:%S.%gZ') AS msg_key,
           CASE WHEN doc IS NULL THEN 'bad_body'
                WHEN json_type(doc, '$.result') = 'OBJECT' THEN 'ok'
                ELSE 'no_result' END AS outcome,
           if(json_type(doc, '$.result.uv') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> '$.result.uv' AS DOUBLE), NULL) AS uv_index,
           if(json_type(doc, '$.result.uv_max_time') = 'VARCHAR',
              doc ->> '$.result.uv_max_time', NULL) AS uv_max_time,
           if(json_type(doc, '$.result.uv_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> '$.result.uv_max' AS DOUBLE), NULL) AS uv_max
    FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM api_responses)
),
response_messages AS (
    SELECT *, concat_ws(' ', coalesce(uv_index::VARCHAR, 'None'), coalesce(uv_max_time, 'None'),
                        coalesce(uv_max::VARCHAR, 'None'), city) AS msg_value
    FROM responses WHERE outcome = 'ok'
)
