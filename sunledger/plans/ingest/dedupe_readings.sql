SELECT lat, lon, read_at, max(uv_index) AS uv_index, count(*) AS n_copies,
       count(DISTINCT uv_index) AS n_values
FROM readings
WHERE lat IS NOT NULL AND lon IS NOT NULL AND read_at IS NOT NULL
GROUP BY ALL
