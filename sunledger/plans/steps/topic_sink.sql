SELECT response_id, msg_key, msg_value FROM response_messages
