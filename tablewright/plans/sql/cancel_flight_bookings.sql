SELECT booking_id, flight_id, CASE WHEN flight_id = 1 THEN 'Cancelled' ELSE status END AS status
FROM (SELECT DISTINCT * FROM bookings)
