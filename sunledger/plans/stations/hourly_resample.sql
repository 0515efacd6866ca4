SELECT lat, lon, read_at AS hour_at, uv_index, false AS interpolated
FROM points WHERE read_at = date_trunc('hour', read_at)
UNION ALL
SELECT lat, lon, hour_at,
       before_uv + (uv_index - before_uv) * date_diff('second', before_at, hour_at) / step_s, true
FROM (
    SELECT *, date_trunc('hour', before_at) + to_hours(unnest([1, 2, 3])) AS hour_at
    FROM steps WHERE step_s <= 10800
)
WHERE hour_at < read_at
