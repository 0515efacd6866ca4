SELECT level, area, data_type, cancer_group, year, sex, case_count
FROM statistics ORDER BY case_count DESC NULLS LAST
