SELECT flight_id, 'flight_number_required' AS rule FROM flights WHERE flight_number IS NULL
UNION ALL SELECT flight_id, 'flight_number_length' FROM flights WHERE length(rtrim(flight_number)) > 10
UNION ALL SELECT flight_id, 'airline_fk' FROM flights f WHERE airline_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airlines a WHERE a.airline_id = f.airline_id)
UNION ALL SELECT flight_id, 'origin_fk' FROM flights f WHERE origin_airport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports a WHERE rtrim(a.airport_code) = rtrim(f.origin_airport))
UNION ALL SELECT flight_id, 'destination_fk' FROM flights f WHERE destination_airport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports a WHERE rtrim(a.airport_code) = rtrim(f.destination_airport))
UNION ALL SELECT flight_id, 'origin_length' FROM flights WHERE length(rtrim(origin_airport)) > 3
UNION ALL SELECT flight_id, 'destination_length' FROM flights WHERE length(rtrim(destination_airport)) > 3
