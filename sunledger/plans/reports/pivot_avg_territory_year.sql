SELECT territory,
       max(avg_uv) FILTER (year = 2011) AS "2011",
       max(avg_uv) FILTER (year = 2012) AS "2012",
       max(avg_uv) FILTER (year = 2013) AS "2013",
       max(avg_uv) FILTER (year = 2014) AS "2014",
       max(avg_uv) FILTER (year = 2015) AS "2015",
       max(avg_uv) FILTER (year = 2016) AS "2016",
       max(avg_uv) FILTER (year = 2017) AS "2017"
FROM territory_years
GROUP BY territory
