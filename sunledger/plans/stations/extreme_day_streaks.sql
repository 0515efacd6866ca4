SELECT lat, lon, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
       max(peak) AS max_uv, avg(peak) AS avg_peak
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY lat, lon ORDER BY day)::INT AS streak
    FROM peaks WHERE peak >= 8
)
GROUP BY lat, lon, streak
HAVING count(*) >= 3
