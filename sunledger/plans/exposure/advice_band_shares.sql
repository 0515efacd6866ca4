WITH levels AS (
    SELECT territory, year,
           CASE WHEN uv_index IS NULL THEN 'missing' WHEN uv_index < 0 THEN 'negative'
                WHEN uv_index = 0 THEN 'zero' WHEN uv_index IN (2, 4, 6) THEN 'boundary'
                WHEN uv_index < 2 THEN '0-2' WHEN uv_index < 4 THEN '2-4'
                WHEN uv_index < 6 THEN '4-6' WHEN uv_index < 8 THEN '6-8'
                ELSE '8+' END AS level,
           count(*) AS n_readings
    FROM readings GROUP BY ALL
)
SELECT territory, year, level, level = 'zero' OR level LIKE '_-_' AS has_advice, n_readings,
       n_readings / sum(n_readings) OVER (PARTITION BY territory, year) AS share
FROM levels
