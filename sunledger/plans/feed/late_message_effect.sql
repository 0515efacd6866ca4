WITH by_arrival AS (
    SELECT time_bucket(INTERVAL 21 SECOND, arrived_at, TIMESTAMP '1970-01-01') AS interval_start,
           count(*) AS arrived, avg(uv_index) AS arrival_avg
    FROM observations GROUP BY ALL
),
by_event AS (
    SELECT window_start AS interval_start, count(*) AS observed, avg(uv_index) AS event_avg
    FROM timed GROUP BY ALL
)
SELECT interval_start, coalesce(arrived, 0) AS n_arrived, coalesce(observed, 0) AS n_observed,
       arrival_avg, event_avg, coalesce(a.band, -1) AS arrival_band,
       coalesce(e.band, -1) AS event_band, arrival_band != event_band AS differs
FROM by_arrival FULL JOIN by_event USING (interval_start)
LEFT JOIN band_ranges a ON round(arrival_avg, 9) BETWEEN a.lowest AND a.highest
LEFT JOIN band_ranges e ON round(event_avg, 9) BETWEEN e.lowest AND e.highest
