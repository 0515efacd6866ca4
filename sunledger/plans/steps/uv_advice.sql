SELECT msg_partition, msg_offset, uv_index, coalesce(advice, 'Unknown') AS advice
FROM observations
LEFT JOIN band_ranges ON round(uv_index, 9) BETWEEN lowest AND highest
