SELECT year,
       max(uv_index) FILTER (month = 1) AS "1",
       max(uv_index) FILTER (month = 2) AS "2",
       max(uv_index) FILTER (month = 3) AS "3",
       max(uv_index) FILTER (month = 4) AS "4",
       max(uv_index) FILTER (month = 5) AS "5",
       max(uv_index) FILTER (month = 6) AS "6",
       max(uv_index) FILTER (month = 7) AS "7",
       max(uv_index) FILTER (month = 8) AS "8",
       max(uv_index) FILTER (month = 9) AS "9",
       max(uv_index) FILTER (month = 10) AS "10",
       max(uv_index) FILTER (month = 11) AS "11",
       max(uv_index) FILTER (month = 12) AS "12"
FROM readings
GROUP BY year ORDER BY year
