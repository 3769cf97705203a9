SELECT request_id, (SELECT max(booking_id) FROM bookings) + row_number() OVER (ORDER BY requested_at, request_id) AS booking_id
FROM (SELECT DISTINCT * FROM booking_requests)
