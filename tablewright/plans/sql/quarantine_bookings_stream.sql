WITH b AS (SELECT DISTINCT * FROM bookings),
r AS (
    SELECT booking_id, list_sort(list_filter([
        CASE WHEN flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = b.flight_id) THEN 'flight_fk' END,
        CASE WHEN passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = b.passenger_id) THEN 'passenger_fk' END,
        CASE WHEN length(rtrim(seat_number)) > 4 THEN 'seat_length' END,
        CASE WHEN status IS NOT NULL AND status NOT IN ('Confirmed', 'Cancelled', 'Waitlisted') THEN 'status' END],
        lambda x: x IS NOT NULL)) AS rules
    FROM b
)
SELECT booking_id, rules FROM r WHERE len(rules) > 0
