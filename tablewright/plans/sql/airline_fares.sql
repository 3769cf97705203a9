SELECT flight_id, flight_number, base_price FROM flights WHERE airline_id = 1
