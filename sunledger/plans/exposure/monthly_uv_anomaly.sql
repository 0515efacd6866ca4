WITH monthly AS (
    SELECT territory, year, month, avg(uv_index) AS avg_uv
    FROM readings WHERE uv_index IS NOT NULL GROUP BY ALL
)
SELECT now.*, avg(now.avg_uv) OVER (PARTITION BY now.territory, now.month) AS usual_uv,
       now.avg_uv - usual_uv AS anomaly, earlier.avg_uv AS year_before_uv
FROM monthly now
LEFT JOIN monthly earlier
       ON (earlier.territory, earlier.year + 1, earlier.month) = (now.territory, now.year, now.month)
