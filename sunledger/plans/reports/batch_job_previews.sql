SELECT 'readings' AS preview, ts, lat, lon, uv_index, year, month,
       dayofyear(day)::INT AS day_of_year, territory, NULL::DOUBLE AS case_count
FROM delivered
UNION ALL BY NAME
SELECT lower(data_type) AS preview, area AS territory, year, case_count
FROM melanoma
WHERE level = 'release' AND year IN (2014, 2015) AND data_type IN ('Incidence', 'Mortality')
