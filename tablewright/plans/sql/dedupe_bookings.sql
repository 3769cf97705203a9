SELECT DISTINCT * FROM bookings
