SELECT 1::BIGINT AS flight_id, count(*)::BIGINT AS bookings FROM (SELECT DISTINCT * FROM bookings) WHERE flight_id = 1
