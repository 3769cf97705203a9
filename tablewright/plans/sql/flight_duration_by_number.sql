SELECT flight_id, flight_number, arrival_time - departure_time AS duration FROM flights WHERE flight_number = 'MB1430'
