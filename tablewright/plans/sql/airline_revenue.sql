SELECT f.airline_id, count(*)::BIGINT AS confirmed, CAST(sum(f.base_price) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT ON (booking_id) booking_id, flight_id, status FROM bookings) b
LEFT JOIN flights f USING (flight_id)
WHERE b.status = 'Confirmed'
GROUP BY f.airline_id
