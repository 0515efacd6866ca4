WITH yearly AS (
    SELECT territory, year, max(uv_index) AS max_uv, avg(uv_index) AS avg_uv
    FROM delivered GROUP BY ALL
),
beside AS (
    SELECT lower(data_type) AS report, territory, yearly.year, max_uv, case_count
    FROM yearly JOIN melanoma ON area = territory AND melanoma.year = yearly.year
    WHERE level = 'release' AND yearly.year IN (2014, 2015)
      AND data_type IN ('Incidence', 'Mortality')
)
SELECT report, territory, year, month, max_uv, avg_uv, case_count
FROM (
    SELECT 'year_summary' AS report, year, max(uv_index) AS max_uv, avg(uv_index) AS avg_uv
    FROM delivered GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'territory_max' AS report, territory, year, max_uv FROM yearly
    UNION ALL BY NAME
    SELECT 'territory_avg' AS report, territory, year, avg_uv FROM yearly
    UNION ALL BY NAME
    SELECT 'month_max' AS report, year, month, max(uv_index) AS max_uv FROM delivered GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'peak_month' AS report, year, month, uv_index AS max_uv
    FROM delivered QUALIFY uv_index = max(uv_index) OVER (PARTITION BY year)
    UNION ALL BY NAME
    FROM beside
    UNION ALL BY NAME
    (SELECT * REPLACE ('top_mortality' AS report) FROM beside
     WHERE beside.report = 'mortality' AND year = 2014
     ORDER BY case_count DESC NULLS LAST, territory LIMIT 5)
)
