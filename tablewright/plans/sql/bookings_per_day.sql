SELECT booking_date, count(*)::BIGINT AS bookings,
       count(*) FILTER (WHERE status = 'Confirmed')::BIGINT AS confirmed,
       count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status = 'Waitlisted')::BIGINT AS waitlisted
FROM (SELECT DISTINCT * FROM bookings) GROUP BY booking_date
