SELECT flight_id,
       CASE WHEN length(flight_number) > 10 AND length(rtrim(flight_number)) <= 10 THEN left(flight_number, 10) ELSE flight_number END AS flight_number,
       airline_id,
       CASE WHEN length(origin_airport) > 3 AND length(rtrim(origin_airport)) <= 3 THEN left(origin_airport, 3)
            WHEN length(origin_airport) < 3 THEN rpad(origin_airport, 3, ' ') ELSE origin_airport END AS origin_airport,
       CASE WHEN length(destination_airport) > 3 AND length(rtrim(destination_airport)) <= 3 THEN left(destination_airport, 3)
            WHEN length(destination_airport) < 3 THEN rpad(destination_airport, 3, ' ') ELSE destination_airport END AS destination_airport,
       departure_time, arrival_time, base_price
FROM flights
