SELECT response_id, city, requested_at, outcome, uv_index,
       if(regexp_full_match(uv_max_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d{3})?)?Z'),
          try_cast(rtrim(uv_max_time, 'Z') AS TIMESTAMP), NULL) AS uv_max_at,
       uv_max
FROM responses
