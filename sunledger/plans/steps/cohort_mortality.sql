FROM area_cohort WHERE data_type = 'Mortality' ORDER BY case_count DESC NULLS LAST
