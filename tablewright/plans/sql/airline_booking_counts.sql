SELECT f.airline_id, count(*)::BIGINT AS bookings, count(*) FILTER (WHERE b.status = 'Confirmed')::BIGINT AS confirmed
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN flights f USING (flight_id) GROUP BY f.airline_id
