SELECT level, area, data_type, cancer_group, year,
       max(case_count) FILTER (sex = 'Males') AS males,
       max(case_count) FILTER (sex = 'Females') AS females,
       max(case_count) FILTER (sex = 'Persons') AS persons,
       persons - males - females AS difference
FROM statistics
WHERE COLUMNS('area|data_type|cancer_group|year') IS NOT NULL
GROUP BY level, area, data_type, cancer_group, year
HAVING difference != 0
