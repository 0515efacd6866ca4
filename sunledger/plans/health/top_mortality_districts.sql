SELECT year, row_number() OVER (PARTITION BY year ORDER BY deaths DESC, district)::INT AS position,
       district, deaths, max_uv
FROM (
    SELECT district, year, max(uv_index) AS max_uv
    FROM readings JOIN stations USING (lat, lon) GROUP BY ALL
) JOIN (
    SELECT area AS district, year, max(case_count) AS deaths
    FROM melanoma
    WHERE level = 'district' AND data_type = 'Mortality' AND case_count IS NOT NULL
    GROUP BY ALL
) USING (district, year)
QUALIFY position <= 5
