SELECT flight_id, seat_number, count(*)::BIGINT AS confirmed FROM (SELECT DISTINCT * FROM bookings)
WHERE status = 'Confirmed' AND flight_id IS NOT NULL AND seat_number IS NOT NULL
GROUP BY flight_id, seat_number HAVING count(*) > 1
