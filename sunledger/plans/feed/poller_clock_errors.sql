WITH early AS (
    SELECT city, arrived_at, (epoch_us(observed_at) - epoch_us(arrived_at)) / 1e6 AS lead_s,
           arrived_at - lag(arrived_at) OVER (PARTITION BY city ORDER BY arrived_at)
               > INTERVAL 1 HOUR AS opens
    FROM timed WHERE lead_s > 60
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY arrived_at) AS spell FROM early
)
SELECT city, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS n_messages,
       max(lead_s) AS ahead_s
FROM numbered GROUP BY city, spell
