WITH archive AS (
    SELECT lat, lon, read_at, max(uv_index) AS archived_uv, true AS archived
    FROM readings GROUP BY ALL
),
latest AS (
    SELECT lat, lon, read_at, uv_index AS delivered_uv, file_id
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY lat, lon, read_at
                               ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT lat, lon, read_at, if(file_id IS NULL, archived_uv, delivered_uv) AS uv_index,
       CASE WHEN file_id IS NULL THEN 'archive' WHEN archived THEN 'replaced' ELSE 'inserted' END
           AS origin,
       file_id
FROM archive FULL JOIN latest USING (lat, lon, read_at)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND read_at IS NOT NULL
