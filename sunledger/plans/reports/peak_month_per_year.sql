SELECT year, month, uv_index AS max_uv
FROM readings
QUALIFY uv_index = max(uv_index) OVER (PARTITION BY year)
ORDER BY year
