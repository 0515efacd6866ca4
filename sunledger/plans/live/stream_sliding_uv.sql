SELECT city, window_start, n_messages, avg_uv, max_uv, coalesce(band, -1) AS band
FROM (
    SELECT city, time_bucket(INTERVAL 5 MINUTE, observed_at) - to_minutes(back) AS window_start,
           count(*) AS n_messages, avg(uv_index) AS avg_uv, max(uv_index) AS max_uv
    FROM (SELECT city, observed_at, uv_index, unnest([0, 5, 10]) AS back FROM timed)
    GROUP BY ALL
)
LEFT JOIN band_ranges ON round(avg_uv, 9) BETWEEN lowest AND highest
