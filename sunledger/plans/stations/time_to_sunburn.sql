-- Fair skin burns at 250 J/m², which is 10,000 UV-index seconds. Doses are in thousandths.
WITH spans AS (
    SELECT lat, lon, day, read_at, step_s,
           if(before_at::DATE = day AND step_s <= 3600,
              round_even((before_uv + uv_index) / 2 * step_s * 1000, 0), 0) AS gain
    FROM steps
),
levels AS (SELECT *, sum(gain) OVER (PARTITION BY lat, lon, day ORDER BY read_at) AS level FROM spans),
stays AS (
    SELECT a.lat, a.lon, a.day, a.read_at AS starts_at,
           date_diff('second', a.read_at, b.read_at)
               - (b.level - (a.level + 1e7)) / b.gain * b.step_s AS stay_s
    FROM levels a ASOF JOIN (FROM levels WHERE gain > 0) b
      ON a.lat = b.lat AND a.lon = b.lon AND a.day = b.day AND a.level + 1e7 <= b.level
)
SELECT lat, lon, day, starts_at, stay_s / 60 AS minutes
FROM stays
QUALIFY row_number() OVER (PARTITION BY lat, lon, day ORDER BY round_even(stay_s, 0), starts_at) = 1
