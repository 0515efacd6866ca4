SELECT territory, year, max_uv, case_count, data_type
FROM exposure_and_outcome WHERE data_type = 'Mortality' AND year = 2014
