SELECT observed_at, uv_index, uv_max_at, uv_max, city FROM observations
