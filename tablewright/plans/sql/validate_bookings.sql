WITH b AS (SELECT DISTINCT * FROM bookings),
v AS (
    SELECT booking_id, 'primary_key' AS rule FROM b WHERE booking_id IN (SELECT booking_id FROM b GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT booking_id, 'flight_fk' FROM b WHERE flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = b.flight_id)
    UNION ALL
    SELECT booking_id, 'passenger_fk' FROM b WHERE passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = b.passenger_id)
    UNION ALL
    SELECT booking_id, 'status' FROM b WHERE status IS NOT NULL AND status NOT IN ('Confirmed', 'Cancelled', 'Waitlisted')
    UNION ALL
    SELECT booking_id, 'seat_length' FROM b WHERE length(rtrim(seat_number)) > 4
)
SELECT booking_id, rule FROM v
