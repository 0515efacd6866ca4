SELECT year, max(uv_index) AS max_uv, avg(uv_index) AS avg_uv
FROM readings GROUP BY year ORDER BY year
