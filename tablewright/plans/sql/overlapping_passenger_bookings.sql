WITH held AS (
    SELECT DISTINCT booking_id, passenger_id, flight_id
    FROM bookings
    WHERE status = 'Confirmed' AND passenger_id IS NOT NULL
),
trips AS (
    SELECT DISTINCT h.passenger_id, f.flight_id, f.departure_time, f.arrival_time
    FROM held h JOIN flights f ON f.flight_id = h.flight_id
    WHERE f.departure_time IS NOT NULL AND f.arrival_time IS NOT NULL
),
scanned AS (
    SELECT *,
           max(arrival_time) OVER (PARTITION BY passenger_id ORDER BY departure_time, flight_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_arrival,
           lead(departure_time) OVER (PARTITION BY passenger_id ORDER BY departure_time, flight_id) AS next_departure
    FROM trips
)
SELECT s.passenger_id, h.booking_id, s.flight_id, s.departure_time, s.arrival_time,
       coalesce(s.departure_time < s.earlier_arrival, false) AS clashes_with_earlier,
       coalesce(s.next_departure < s.arrival_time, false) AS clashes_with_later
FROM scanned s JOIN held h ON h.passenger_id = s.passenger_id AND h.flight_id = s.flight_id
WHERE coalesce(s.departure_time < s.earlier_arrival, false) OR coalesce(s.next_departure < s.arrival_time, false)
