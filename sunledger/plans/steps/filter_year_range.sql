SELECT level, area, data_type, cancer_group, year, sex, case_count
FROM statistics WHERE year IN (2014, 2015)
