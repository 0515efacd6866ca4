SELECT territory, year, avg_uv, case_count, data_type, count_rank FROM exposure_and_outcome
