SELECT uv_text, uv_index FROM all_readings
