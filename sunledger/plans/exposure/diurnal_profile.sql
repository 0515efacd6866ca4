SELECT territory, month, hour(read_at)::INT AS hour, count(*) AS n_values, avg(uv_index) AS avg_uv,
       max(uv_index) AS max_uv, avg((uv_index > 2)::INT) AS share_above_2
FROM readings
WHERE read_at IS NOT NULL AND uv_index IS NOT NULL
GROUP BY ALL
