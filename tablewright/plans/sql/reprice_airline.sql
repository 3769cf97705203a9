SELECT flight_id, airline_id,
       CASE WHEN airline_id = 1 THEN CAST(base_price * 1.1 AS DECIMAL(10,2)) ELSE base_price END AS base_price
FROM flights
