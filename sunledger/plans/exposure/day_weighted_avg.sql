WITH kept AS (FROM readings WHERE lat IS NOT NULL AND lon IS NOT NULL AND uv_index IS NOT NULL),
days AS (SELECT territory, year, lat, lon, day, avg(uv_index) AS mean FROM kept GROUP BY ALL),
per_station AS (
    SELECT territory, year, lat, lon, count(*) AS n_days, avg(mean) AS mean FROM days GROUP BY ALL
)
SELECT territory, year, count(*) AS n_stations, sum(n_days)::BIGINT AS n_station_days, plain_avg,
       avg(mean) AS balanced_avg
FROM per_station
JOIN (SELECT territory, year, avg(uv_index) AS plain_avg FROM kept GROUP BY ALL)
     USING (territory, year)
GROUP BY ALL
