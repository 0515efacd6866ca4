SELECT ts, lat, lon, uv_index, year, month, dayofyear(day)::INT AS day_of_year, territory
FROM readings
ORDER BY uv_index DESC NULLS LAST, ts, lat NULLS FIRST, lon NULLS FIRST
LIMIT 20
