SELECT stations.territory, year, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations,
       max(uv_index) AS max_uv, avg(uv_index) AS avg_uv,
       count(*) FILTER (stations.territory IS DISTINCT FROM readings.territory) AS n_differing
FROM readings LEFT JOIN stations USING (lat, lon)
GROUP BY ALL
