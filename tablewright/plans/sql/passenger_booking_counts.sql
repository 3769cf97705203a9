SELECT p.passenger_id, count(b.booking_id)::BIGINT AS bookings, count(DISTINCT b.flight_id)::BIGINT AS flights
FROM passengers p LEFT JOIN (SELECT DISTINCT * FROM bookings) b USING (passenger_id) GROUP BY p.passenger_id
