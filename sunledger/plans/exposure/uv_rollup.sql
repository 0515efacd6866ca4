SELECT territory, year, month, count(*) AS n_readings, count(uv_index) AS n_values,
       max(uv_index) AS max_uv, avg(uv_index) AS avg_uv
FROM readings
GROUP BY CUBE (territory, year, month)
HAVING count(*) > 0
