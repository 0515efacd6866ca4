SELECT msg_partition, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_key,
       msg_value
FROM uv_messages
