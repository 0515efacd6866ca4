SELECT lat, lon, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_points,
       max(uv_index) AS max_uv
FROM (
    SELECT *, sum(if(before_uv >= 8 AND step_s <= 3600, 0, 1))
              OVER (PARTITION BY lat, lon ORDER BY read_at) AS episode
    FROM steps WHERE uv_index >= 8
)
GROUP BY lat, lon, episode
