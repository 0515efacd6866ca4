SELECT msg_partition, msg_offset, observed_at, uv_index, uv_max_at, uv_max, city FROM observations
