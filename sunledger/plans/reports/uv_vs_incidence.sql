SELECT territory, year, max_uv, case_count, data_type, count_rank
FROM exposure_and_outcome WHERE data_type = 'Incidence' ORDER BY count_rank
