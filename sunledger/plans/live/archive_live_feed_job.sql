SELECT city,
       strftime(observed_at + to_minutes(utc_offset_min), '%Y-%m-%d %H:%M:%S') AS ts,
       lat, lon, max(uv_index) AS uv_index, count(*) AS n_messages
FROM timed JOIN cities USING (city)
WHERE observed_at <= arrived_at + INTERVAL 60 SECOND
GROUP BY ALL
