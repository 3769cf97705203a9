SELECT flight_id, departure_time, arrival_time FROM flights WHERE arrival_time < departure_time
