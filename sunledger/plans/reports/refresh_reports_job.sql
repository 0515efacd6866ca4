WITH keyed AS (
    SELECT territory, year, bool_or(source = 'delivery') AS is_delivered,
           max(uv_index) FILTER (source = 'archive') AS old_uv,
           last(uv_index ORDER BY delivered_at, file_id, line_no) FILTER (source = 'delivery')
               AS delivered_uv,
           if(is_delivered, delivered_uv, old_uv) AS new_uv
    FROM placed_readings
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND read_at IS NOT NULL
    GROUP BY lat, lon, read_at, territory, year
),
counts AS (
    SELECT area AS territory, year, data_type,
           max(case_count) FILTER (level = 'territory') AS old_value,
           if(bool_or(level = 'release'),
              last(case_count ORDER BY line_no) FILTER (level = 'release'), old_value) AS new_value
    FROM melanoma WHERE level != 'district' GROUP BY area, year, data_type
),
figures AS (
    SELECT territory, year, 'max_uv' AS measure, max(old_uv) AS old_value, max(new_uv) AS new_value
    FROM keyed GROUP BY ALL
    UNION ALL
    SELECT territory, year, 'avg_uv', avg(old_uv), avg(new_uv) FROM keyed GROUP BY ALL
    UNION ALL
    SELECT territory, year, measure, old_value, new_value
    FROM (
        SELECT DISTINCT territory, year, unnest(['cases', 'deaths']) AS measure,
               unnest(['Incidence', 'Mortality']) AS data_type
        FROM keyed WHERE year IN (2014, 2015)
    )
    LEFT JOIN counts USING (territory, year, data_type)
)
SELECT *, coalesce(abs(old_value - new_value) > 1e-9, old_value IS DISTINCT FROM new_value) AS changed
FROM figures
