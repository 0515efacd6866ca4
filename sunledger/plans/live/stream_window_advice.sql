SELECT city, window_start, n_messages, avg_uv, coalesce(advice, 'Unknown') AS advice
FROM (
    SELECT city, window_start, count(*) AS n_messages, avg(uv_index) AS avg_uv
    FROM timed
    WHERE arrived_at <= window_start + INTERVAL 21 SECOND + INTERVAL 42 SECOND
    GROUP BY ALL
)
LEFT JOIN band_ranges ON round(avg_uv, 9) BETWEEN lowest AND highest
