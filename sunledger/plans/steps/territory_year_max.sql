SELECT territory, year, max_uv FROM territory_years
