WITH rates AS (
    SELECT area, year, data_type, cancer_group, sex, max(rate) AS rate
    FROM statistics
    WHERE level = 'district' AND COLUMNS('data_type|cancer_group|sex|rate') IS NOT NULL
    GROUP BY ALL
)
SELECT data_type, cancer_group, sex, rates.year - exposure.year AS lag_years, count(*) AS n_pairs,
       if(count(DISTINCT rate) > 1 AND count(DISTINCT avg_peak) > 1, corr(rate, avg_peak), NULL)
           AS correlation,
       if(count(DISTINCT rate) > 1 AND count(DISTINCT avg_peak) > 1, regr_slope(rate, avg_peak), NULL)
           AS slope
FROM district_exposure exposure
JOIN rates ON area = district AND rates.year - exposure.year BETWEEN 0 AND 3
GROUP BY ALL
HAVING count(*) >= 3
