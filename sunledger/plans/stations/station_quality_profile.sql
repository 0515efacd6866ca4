SELECT if(lon IS NULL, NULL, lat) AS lat, if(lat IS NULL, NULL, lon) AS lon, count(*) AS n_readings,
       count(*) - count(day) AS n_undated, count(*) - count(uv_index) AS n_no_uv,
       count(*) FILTER (uv_index < 0) AS n_negative,
       count(*) - count(DISTINCT as_written) AS n_repeats,
       count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day
FROM all_readings
GROUP BY 1, 2
