FROM district_exposure
LEFT JOIN (
    SELECT area AS district, year, max(case_count) FILTER (data_type = 'Incidence') AS cases,
           max(case_count) FILTER (data_type = 'Mortality') AS deaths
    FROM melanoma WHERE level = 'district' GROUP BY ALL
) USING (district, year)
