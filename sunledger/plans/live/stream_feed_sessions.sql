WITH marked AS (
    SELECT *, observed_at - lag(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS silence
    FROM timed
)
SELECT city, min(observed_at) AS session_start, max(observed_at) AS session_end,
       count(*) AS n_messages, max(uv_index) AS max_uv
FROM (
    SELECT *, sum(if(silence > INTERVAL 300 SECOND, 1, 0))
              OVER (PARTITION BY city ORDER BY observed_at) AS session
    FROM marked
)
GROUP BY city, session
