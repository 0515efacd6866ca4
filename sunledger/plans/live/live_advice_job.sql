SELECT interval_start, n_messages, avg_uv, coalesce(advice, 'Unknown') AS advice
FROM (
    SELECT time_bucket(INTERVAL 21 SECOND, arrived_at, TIMESTAMP '1970-01-01') AS interval_start,
           count(*) AS n_messages, avg(uv_index) AS avg_uv
    FROM observations GROUP BY ALL
)
LEFT JOIN band_ranges ON round(avg_uv, 9) BETWEEN lowest AND highest
