WITH given AS (
    SELECT district, stat_year AS year, sex, max(population) AS population
    FROM district_population WHERE population > 0 GROUP BY ALL
),
both_sexes AS (
    SELECT district, year, 'Persons' AS sex, sum(population)::BIGINT AS summed
    FROM given WHERE sex IN ('Males', 'Females') GROUP BY ALL HAVING count(*) = 2
),
figures AS (
    SELECT area AS district, year, sex, data_type,
           max(case_count) FILTER (case_count >= 0) AS n
    FROM statistics
    WHERE level = 'district' AND cancer_group = 'Melanoma of the skin'
      AND data_type IN ('Incidence', 'Mortality') AND COLUMNS('^(area|year|sex)$') IS NOT NULL
    GROUP BY ALL
)
SELECT district, year, sex, data_type, n AS case_count, residents AS population,
       n * 1e5 / residents AS rate,
       if(n = 0, 0, n * greatest(1 - 1 / (9 * n) - 1.96 / (3 * sqrt(n)), 0) ^ 3) * 1e5 / residents
           AS rate_low,
       (n + 1) * (1 - 1 / (9 * (n + 1)) + 1.96 / (3 * sqrt(n + 1))) ^ 3 * 1e5 / residents
           AS rate_high
FROM (
    SELECT *, coalesce(population, summed) AS residents
    FROM figures
    LEFT JOIN given USING (district, year, sex)
    LEFT JOIN both_sexes USING (district, year, sex)
)
