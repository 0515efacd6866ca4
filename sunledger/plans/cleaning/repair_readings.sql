WITH positions AS (
    SELECT lat, lon, count(*) AS n FROM all_readings WHERE lat + lon IS NOT NULL GROUP BY ALL
),
strays AS (FROM positions ANTI JOIN stations USING (lat, lon)),
swapped AS (
    SELECT DISTINCT a.lat, a.lon, b.lat AS true_lat, b.lon AS true_lon
    FROM strays a JOIN stations b ON a.lat = b.lon AND a.lon = b.lat
),
nearest AS (
    SELECT a.lat, a.lon, a.n, b.lat AS true_lat, b.lon AS true_lon,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_km
    FROM strays a JOIN stations b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE distance_km <= 2 AND abs(a.lat) <= 90 AND abs(a.lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY a.lat, a.lon
                               ORDER BY round(distance_km, 6), station_id) = 1
),
fixes AS (
    FROM swapped
    UNION ALL
    SELECT a.lat, a.lon, true_lat, true_lon
    FROM (FROM nearest ANTI JOIN swapped USING (lat, lon)) a
    JOIN positions own ON own.lat = true_lat AND own.lon = true_lon
    WHERE a.n <= 0.1::DOUBLE * own.n
),
judged AS (
    SELECT *, regexp_full_match(ts, '\s*\d\d/\d\d/\d{4} \d\d:\d\d\s*') AS day_first,
           regexp_full_match(uv_text, '\s*-?\d+,\d\d?\s*') AS comma
    FROM all_readings LEFT JOIN fixes USING (lat, lon)
)
SELECT coalesce(true_lat, judged.lat) AS lat, coalesce(true_lon, judged.lon) AS lon,
       if(day_first, try_strptime(trim(ts)[:10], '%d/%m/%Y')::DATE, day) AS day,
       if(day_first, try_strptime(trim(ts), '%d/%m/%Y %H:%M'), read_at) AS read_at,
       if(comma, try_cast(replace(uv_text, ',', '.') AS DOUBLE), uv_index) AS uv_index,
       concat_ws(' ', if(day_first, 'ts', NULL), if(true_lat != judged.lat, 'lat', NULL),
                 if(true_lon != judged.lon, 'lon', NULL), if(comma, 'uv_index', NULL)) AS repaired
FROM judged
