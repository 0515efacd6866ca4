SELECT response_id, msg_key FROM responses
