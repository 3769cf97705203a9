SELECT b.booking_id, b.flight_id, f.flight_number, f.origin_airport, f.destination_airport, f.departure_time, b.status
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN flights f USING (flight_id)
WHERE b.passenger_id = 1 ORDER BY f.departure_time NULLS LAST, b.booking_id
