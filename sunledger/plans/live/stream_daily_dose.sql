WITH slots AS (
    SELECT city, time_bucket(INTERVAL 10 MINUTE, observed_at) AS slot_start, avg(uv_index) AS level
    FROM timed WHERE uv_index >= 0 GROUP BY ALL
),
running AS (
    SELECT *, sum(level / 6) OVER (PARTITION BY city, local_day ORDER BY slot_start) AS so_far
    FROM (
        SELECT *, (slot_start + to_minutes(coalesce(utc_offset_min, 0)))::DATE AS local_day
        FROM slots LEFT JOIN cities USING (city)
    )
)
SELECT city, local_day, count(*) * 600 AS covered_s, sum(level) / 6 AS dose,
       min(slot_start + INTERVAL 10 MINUTE) FILTER (round(so_far, 9) >= round(250 / 90, 9)) AS burnt_by
FROM running GROUP BY ALL
