SELECT airport_code, airport_name, city, country FROM airports
