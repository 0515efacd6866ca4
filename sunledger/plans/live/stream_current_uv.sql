SELECT city, observed_at, uv_index
FROM timed
QUALIFY row_number() OVER (PARTITION BY city ORDER BY observed_at DESC, uv_index DESC NULLS LAST) = 1
