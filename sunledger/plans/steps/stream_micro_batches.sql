SELECT city, count(*) AS count, batch_id::INT AS batch_id FROM replayed GROUP BY ALL
