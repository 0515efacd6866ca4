SELECT lat, lon, day, peak AS max_uv,
       avg(peak) OVER (station RANGE INTERVAL 6 DAY PRECEDING) AS avg_7d,
       avg(peak) OVER (station RANGE INTERVAL 29 DAY PRECEDING) AS avg_30d,
       count(*) OVER (station RANGE INTERVAL 29 DAY PRECEDING)::INT AS n_days_30d,
       peak > coalesce(max(peak) OVER (station ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), -1)
           AS is_record
FROM peaks
WINDOW station AS (PARTITION BY lat, lon ORDER BY day)
