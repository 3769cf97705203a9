SELECT booking_id, status FROM (SELECT DISTINCT * FROM bookings)
WHERE status IS DISTINCT FROM 'Cancelled'
