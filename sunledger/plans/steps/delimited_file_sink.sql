SELECT year, month, max(uv_index) AS max_uv FROM readings GROUP BY ALL ORDER BY year, month
