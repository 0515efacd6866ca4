SELECT lat, lon, msg_key, concat_ws(' ', uv_index, uv_max_time, uv_max, city) AS msg_value,
       uv_index, uv_max_time, uv_max, city
FROM (
    SELECT lat, lon, day, uv_index, replace(territory, ' ', '') AS city,
           strftime(read_at, '%Y-%m-%dT%H:%M:%S.000Z') AS msg_key
    FROM points
) JOIN (
    SELECT lat, lon, day, max(uv_index) AS uv_max,
           strftime(first(read_at ORDER BY uv_index DESC, read_at), '%Y-%m-%dT%H:%M:%S.000Z')
               AS uv_max_time
    FROM points GROUP BY ALL
) USING (lat, lon, day)
