WITH examples AS (
    SELECT lat, lon, month, peak, cos(2 * pi() * dayofyear(day) / 365.25) AS c,
           sin(2 * pi() * dayofyear(day) / 365.25) AS s
    FROM peaks
),
-- Frisch-Waugh: regress on the part of the sine that the cosine leaves unexplained.
partialled AS (
    SELECT *, s - regr_slope(s, c) OVER (PARTITION BY lat, lon) * c AS s_alone FROM examples
),
with_sine AS (
    SELECT *, regr_slope(peak, s_alone) OVER (PARTITION BY lat, lon) AS sin_term FROM partialled
),
fitted AS (
    SELECT *, regr_slope(peak - sin_term * s, c) OVER station AS cos_term,
           regr_intercept(peak - sin_term * s, c) OVER station AS level
    FROM with_sine
    WINDOW station AS (PARTITION BY lat, lon)
)
SELECT lat, lon, count(*) AS n_days, first(level) AS level, first(cos_term) AS cos_term,
       first(sin_term) AS sin_term, sqrt(avg((peak - level - cos_term * c - sin_term * s) ^ 2)) AS rmse
FROM fitted
GROUP BY lat, lon
HAVING count(DISTINCT month) >= 6
