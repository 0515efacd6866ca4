SELECT msg_partition, msg_offset, arrived_at,
       if(n_tokens IS NULL, 'bad_value', 'too_few_fields') AS reason, n_tokens::INT AS n_tokens
FROM messages
WHERE n_tokens IS NULL OR n_tokens < 4
