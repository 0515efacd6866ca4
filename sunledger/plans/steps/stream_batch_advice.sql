SELECT avg_uv, advice, batch_id::INT AS batch_id FROM batch_advice
