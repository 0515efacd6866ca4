SELECT lat, lon, territory FROM all_readings
