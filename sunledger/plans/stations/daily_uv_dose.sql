SELECT lat, lon, day, coalesce(sum(span_s), 0)::BIGINT AS covered_s,
       coalesce(sum((before_uv + uv_index) / 2 * span_s / 3600), 0) AS dose
FROM (SELECT *, if(before_at::DATE = day AND step_s <= 3600, step_s, NULL) AS span_s FROM steps)
GROUP BY ALL
