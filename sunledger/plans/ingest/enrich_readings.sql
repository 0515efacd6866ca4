SELECT ts, lat, lon, uv_index, year, month, dayofyear(day)::INT AS day_of_year, territory
FROM readings
