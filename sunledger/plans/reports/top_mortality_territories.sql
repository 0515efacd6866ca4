SELECT row_number() OVER (ORDER BY case_count DESC NULLS LAST, territory)::INT AS position,
       territory, year, max_uv, case_count, data_type
FROM exposure_and_outcome
WHERE data_type = 'Mortality' AND year = 2014
ORDER BY position LIMIT 5
