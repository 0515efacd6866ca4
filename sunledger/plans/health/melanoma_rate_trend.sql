SELECT level, area, data_type, count(*)::INT AS n_years, min(year) AS first_year,
       max(year) AS last_year, exp(regr_slope(ln(rate), year)) AS yearly_factor
FROM (
    SELECT level, area, data_type, year, max(rate) AS rate
    FROM melanoma
    WHERE level != 'release' AND data_type IN ('Incidence', 'Mortality')
      AND area IS NOT NULL AND year IS NOT NULL AND rate > 0
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) >= 5
