SELECT response_id, msg_key, msg_value, uv_index, uv_max_time, uv_max, city FROM response_messages
