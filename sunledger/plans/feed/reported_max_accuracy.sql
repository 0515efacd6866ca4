SELECT city, observed_at::DATE AS day,
       first(uv_max ORDER BY observed_at, uv_max DESC) AS first_reported,
       first(uv_max ORDER BY observed_at DESC, uv_max DESC) AS last_reported,
       max(uv_index) AS observed_max, observed_max - first_reported AS shortfall,
       count(*) AS n_messages, count(*) FILTER (uv_index > uv_max) AS n_above
FROM timed
WHERE uv_index IS NOT NULL AND uv_max IS NOT NULL
GROUP BY 1, 2
