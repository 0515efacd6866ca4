SELECT lat, lon, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_points, uv_index
FROM (
    SELECT *, sum(if(uv_index = before_uv, 0, 1)) OVER (PARTITION BY lat, lon ORDER BY read_at) AS run
    FROM steps
)
WHERE uv_index > 0
GROUP BY lat, lon, day, run, uv_index
HAVING n_points >= 4 AND date_diff('second', started_at, ended_at) >= 7200
