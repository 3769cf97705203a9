WITH b AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM bookings) WHERE flight_id = 1),
r AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM booking_requests) q
      WHERE flight_id = 1 AND EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = 1)
        AND (passenger_id IS NULL OR EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = q.passenger_id))
        AND (seat_number IS NULL OR length(rtrim(seat_number)) <= 4))
SELECT 1::BIGINT AS flight_id, b.n::BIGINT AS before, (b.n + r.n)::BIGINT AS after FROM b, r
