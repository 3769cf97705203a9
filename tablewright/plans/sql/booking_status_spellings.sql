WITH b AS (SELECT DISTINCT ON (booking_id) booking_id, status FROM bookings),
allowed(allowed_status) AS (VALUES ('Confirmed'), ('Cancelled'), ('Waitlisted'))
SELECT b.booking_id, b.status, a.allowed_status
FROM b JOIN allowed a ON lower(trim(b.status)) = lower(a.allowed_status)
WHERE b.status NOT IN ('Confirmed', 'Cancelled', 'Waitlisted')
