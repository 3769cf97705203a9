SELECT b.booking_id, f.flight_number, f.departure_time, f.arrival_time - f.departure_time AS duration,
       CASE WHEN f.base_price < 300 THEN 'Budget' WHEN f.base_price BETWEEN 300 AND 800 THEN 'Standard' ELSE 'Premium' END AS category, p.first_name, p.last_name, b.status
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN flights f USING (flight_id) LEFT JOIN passengers p USING (passenger_id)
