SELECT year, max(uv_index) AS max_uv FROM readings GROUP BY year
