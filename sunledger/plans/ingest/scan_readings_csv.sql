SELECT ts, lat, lon, uv_index FROM delivered_text
