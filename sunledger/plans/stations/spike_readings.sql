SELECT lat, lon, read_at, uv_index, before_uv, after_uv
FROM steps
WHERE step_s <= 3600 AND date_diff('second', read_at, after_at) <= 3600
  AND round(uv_index - before_uv, 6) > 3 AND round(uv_index - after_uv, 6) > 3
