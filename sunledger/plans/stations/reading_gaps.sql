SELECT lat, lon, before_at AS gap_start, read_at AS gap_end, step_s AS gap_s,
       quantile_disc(step_s, 0.5) OVER (PARTITION BY lat, lon) AS usual_step_s
FROM steps
WHERE before_at::DATE = day
QUALIFY step_s > 3 * usual_step_s
