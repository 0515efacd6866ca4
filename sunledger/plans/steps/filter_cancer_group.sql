SELECT level, area, data_type, cancer_group, year, sex, case_count
FROM statistics WHERE cancer_group = 'Melanoma of the skin'
