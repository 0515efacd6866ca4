SELECT territory, year,
       row_number() OVER (PARTITION BY territory, year ORDER BY max_uv DESC, day)::INT AS position,
       day, max_uv
FROM (SELECT territory, year, day, max(uv_index) AS max_uv FROM readings GROUP BY ALL)
WHERE max_uv IS NOT NULL
QUALIFY position <= 10
