SELECT f.flight_id, count(b.booking_id)::BIGINT AS bookings,
       count(*) FILTER (WHERE b.status = 'Confirmed')::BIGINT AS confirmed,
       count(*) FILTER (WHERE b.status = 'Cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE b.status = 'Waitlisted')::BIGINT AS waitlisted
FROM flights f LEFT JOIN (SELECT DISTINCT * FROM bookings) b USING (flight_id) GROUP BY f.flight_id
