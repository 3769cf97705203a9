SELECT b.booking_id, b.flight_id, b.booking_date, f.departure_time
FROM (SELECT DISTINCT * FROM bookings) b JOIN flights f USING (flight_id)
WHERE b.booking_date > CAST(f.departure_time AS DATE)
