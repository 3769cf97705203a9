SELECT flight_id, airline_id FROM flights
WHERE airline_id IN (SELECT airline_id FROM airlines WHERE length(rtrim(airline_name)) > 100)
