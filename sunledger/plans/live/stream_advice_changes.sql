SELECT *, lag(band) OVER (PARTITION BY city ORDER BY window_start) AS previous_band
FROM city_windows
WHERE avg_uv IS NOT NULL
QUALIFY band IS DISTINCT FROM previous_band
