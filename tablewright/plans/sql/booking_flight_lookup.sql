SELECT b.booking_id, b.flight_id, f.flight_number, f.departure_time, f.base_price
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN flights f USING (flight_id)
