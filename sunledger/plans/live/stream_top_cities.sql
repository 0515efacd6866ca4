SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY max_uv DESC, city)::INT AS position,
       city, max_uv
FROM (
    SELECT date_trunc('hour', observed_at) AS hour_start, city, max(uv_index) AS max_uv
    FROM timed WHERE uv_index IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 5
