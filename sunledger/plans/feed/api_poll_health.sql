SELECT * REPLACE (max(last_good_at) OVER (PARTITION BY city ORDER BY hour_start) AS last_good_at)
FROM (
    SELECT city, date_trunc('hour', requested_at) AS hour_start, count(*) AS n_polls,
           count(*) FILTER (http_status IS NULL) AS n_timeouts,
           count(*) FILTER (http_status != 200) AS n_http_errors,
           count(*) FILTER (http_status = 200 AND uv_index IS NULL) AS n_unusable,
           count(uv_index) FILTER (http_status = 200) AS n_good,
           max(requested_at) FILTER (http_status = 200 AND uv_index IS NOT NULL) AS last_good_at
    FROM responses GROUP BY ALL
)
