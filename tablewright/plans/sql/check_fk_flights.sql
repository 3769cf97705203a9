SELECT flight_id, 'airline_id' AS column_name, CAST(airline_id AS VARCHAR) AS value FROM flights f
WHERE airline_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airlines a WHERE a.airline_id = f.airline_id)
UNION ALL
SELECT flight_id, 'origin_airport', origin_airport FROM flights f
WHERE origin_airport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports a WHERE rtrim(a.airport_code) = rtrim(f.origin_airport))
UNION ALL
SELECT flight_id, 'destination_airport', destination_airport FROM flights f
WHERE destination_airport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports a WHERE rtrim(a.airport_code) = rtrim(f.destination_airport))
