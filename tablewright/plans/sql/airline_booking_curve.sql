WITH b AS (SELECT DISTINCT * FROM bookings WHERE status = 'Confirmed' AND booking_date IS NOT NULL),
daily AS (
    SELECT f.airline_id, date_diff('day', b.booking_date, f.departure_time::DATE)::INTEGER AS days_before,
           count(*) AS new_bookings
    FROM b JOIN flights f USING (flight_id)
    WHERE f.departure_time IS NOT NULL
    GROUP BY ALL
)
SELECT d.airline_id, d.days_before, d.new_bookings, sum(e.new_bookings)::BIGINT AS total_bookings,
       sum(e.new_bookings)::DOUBLE
       / (SELECT sum(new_bookings) FROM daily a WHERE a.airline_id IS NOT DISTINCT FROM d.airline_id) AS share
FROM daily d JOIN daily e ON e.airline_id IS NOT DISTINCT FROM d.airline_id AND e.days_before >= d.days_before
GROUP BY d.airline_id, d.days_before, d.new_bookings
