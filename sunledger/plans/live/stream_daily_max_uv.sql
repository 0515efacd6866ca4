SELECT city, observed_at::DATE AS day, max(uv_max) AS reported_max_uv,
       max(uv_index) AS observed_max_uv
FROM timed
GROUP BY ALL
