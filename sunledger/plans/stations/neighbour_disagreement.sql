WITH listed AS (SELECT station_id, day, peak FROM peaks JOIN stations USING (lat, lon)),
ratios AS (
    SELECT own.station_id, own.peak / median(other.peak) AS ratio
    FROM listed own
    JOIN station_pairs USING (station_id)
    JOIN listed other ON other.station_id = other_id AND other.day = own.day
    GROUP BY own.station_id, own.day, own.peak
    HAVING count(*) >= 2 AND median(other.peak) > 0
)
SELECT station_id, count(*) AS n_days, median(ratio) AS median_ratio,
       round(median_ratio, 6) NOT BETWEEN 0.8 AND 1.25 AS suspect
FROM ratios
GROUP BY station_id
