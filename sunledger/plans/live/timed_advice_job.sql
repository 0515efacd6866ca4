SELECT msg_partition, msg_offset, uv_index, batch_id, avg_uv, advice
FROM replayed JOIN batch_advice USING (batch_id)
