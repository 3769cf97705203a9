SELECT flight_id, flight_number, base_price,
       CASE WHEN base_price < 300 THEN 'Budget' WHEN base_price BETWEEN 300 AND 800 THEN 'Standard' ELSE 'Premium' END AS category
FROM flights
