WITH levels AS (
    SELECT lat, lon, year, month, avg(peak) AS level
    FROM peaks SEMI JOIN stations USING (lat, lon) GROUP BY ALL
),
distances AS (
    SELECT lat, lon, (round(lat * 2) + north) / 2 AS grid_lat, (round(lon * 2) + east) / 2 AS grid_lon,
           2 * 6371 * asin(sqrt(sin(radians(grid_lat - lat) / 2) ^ 2 + cos(radians(lat))
               * cos(radians(grid_lat)) * sin(radians(grid_lon - lon) / 2) ^ 2)) AS km
    FROM stations, range(-2, 3) n(north), range(-8, 9) e(east)
)
SELECT grid_lat, grid_lon, year, month, count(*) AS n_stations,
       sum(level / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS uv_level
FROM levels JOIN distances USING (lat, lon)
WHERE km <= 50
GROUP BY ALL
