SELECT booking_id, flight_id FROM (SELECT DISTINCT * FROM bookings)
WHERE flight_id IN (SELECT flight_id FROM flights WHERE airline_id = 1 AND departure_time < TIMESTAMP '2026-03-01 00:00:00')
