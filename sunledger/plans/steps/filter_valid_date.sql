SELECT ts, lat, lon, uv_index, year FROM readings
