WITH counts AS (
    SELECT area AS district, cancer_group, year, data_type, max(case_count) AS n
    FROM statistics
    WHERE level = 'district' AND sex = 'Persons' AND case_count IS NOT NULL
    GROUP BY ALL
)
SELECT district, cancer_group, count(*)::INT AS n_years, sum(new.n) AS cases, sum(died.n) AS deaths,
       deaths / nullif(cases, 0) AS ratio
FROM counts new JOIN counts died USING (district, cancer_group, year)
WHERE new.data_type = 'Incidence' AND died.data_type = 'Mortality'
GROUP BY district, cancer_group
