SELECT CASE WHEN f.base_price < 300 THEN 'Budget' WHEN f.base_price BETWEEN 300 AND 800 THEN 'Standard' ELSE 'Premium' END AS category, count(*)::BIGINT AS bookings
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN flights f USING (flight_id) GROUP BY 1
