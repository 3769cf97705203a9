WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT booking_id, 'flight_id' AS column_name, flight_id AS value FROM b
WHERE flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = b.flight_id)
UNION ALL
SELECT booking_id, 'passenger_id', passenger_id FROM b
WHERE passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = b.passenger_id)
