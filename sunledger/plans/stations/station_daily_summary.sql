SELECT lat, lon, day, count(*) AS n_points, max(uv_index) AS max_uv, avg(uv_index) AS avg_uv,
       first(read_at ORDER BY uv_index DESC, read_at) AS peak_at,
       min(read_at) FILTER (uv_index > 2) AS sunscreen_from,
       max(read_at) FILTER (uv_index > 2) AS sunscreen_until
FROM points
GROUP BY ALL
