WITH measured AS (
    SELECT unnest(['Incidence', 'Mortality']) AS data_type, territory, year, n_readings AS readings
    FROM territory_years WHERE year IN (2014, 2015)
),
counted AS (
    SELECT data_type, territory, year, count(*) AS figures, max(case_count) AS case_count
    FROM cohort WHERE territory IS NOT NULL GROUP BY ALL
)
SELECT data_type, territory, year, coalesce(readings, 0) AS n_readings,
       coalesce(figures, 0) AS n_stat_rows,
       CASE WHEN n_readings = 0 THEN 'no_readings' WHEN n_stat_rows = 0 THEN 'no_statistics'
            WHEN n_stat_rows > 1 THEN 'repeated' WHEN case_count IS NULL THEN 'no_count'
            ELSE 'matched' END AS finding
FROM measured FULL JOIN counted USING (data_type, territory, year)
