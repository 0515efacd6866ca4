SELECT *, n_windows / sum(n_windows) OVER (PARTITION BY city, local_day) AS share
FROM (
    SELECT city, (window_start + to_minutes(coalesce(utc_offset_min, 0)))::DATE AS local_day, band,
           count(*) AS n_windows
    FROM city_windows LEFT JOIN cities USING (city)
    GROUP BY ALL
)
