WITH strays AS (
    SELECT lat, lon, count(*) AS n_readings
    FROM all_readings ANTI JOIN stations USING (lat, lon)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
),
nearest AS (
    SELECT a.lat, a.lon, station_id, territory,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_km
    FROM strays a JOIN stations b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE distance_km <= 2
    QUALIFY row_number() OVER (PARTITION BY a.lat, a.lon
                               ORDER BY round(distance_km, 6), station_id) = 1
)
FROM strays LEFT JOIN nearest USING (lat, lon)
