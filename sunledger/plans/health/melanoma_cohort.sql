SELECT data_type, territory, year, case_count,
       rank() OVER (PARTITION BY data_type ORDER BY case_count DESC NULLS LAST)::INT AS count_rank
FROM cohort
ORDER BY data_type, count_rank
