SELECT flight_id, status, count(DISTINCT booking_id)::BIGINT AS bookings
FROM bookings GROUP BY flight_id, status
