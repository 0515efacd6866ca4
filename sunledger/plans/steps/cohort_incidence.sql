FROM area_cohort WHERE data_type = 'Incidence' ORDER BY case_count DESC NULLS LAST
