WITH RECURSIVE reached(station_id, via) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT other_id, via FROM reached JOIN station_pairs USING (station_id) WHERE via < other_id
)
SELECT station_id, network_id, count(*) OVER (PARTITION BY network_id) AS n_members,
       coalesce(n_links, 0) AS n_links
FROM (SELECT station_id, min(via) AS network_id FROM reached GROUP BY ALL)
LEFT JOIN (SELECT station_id, count(*) AS n_links FROM station_pairs GROUP BY ALL) USING (station_id)
