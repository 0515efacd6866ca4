SELECT ts, year, month, dayofyear(day)::INT AS day_of_year FROM all_readings
