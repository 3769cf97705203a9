SELECT booking_id, status FROM (SELECT DISTINCT * FROM bookings)
WHERE status IS NOT NULL AND status NOT IN ('Confirmed', 'Cancelled', 'Waitlisted')
