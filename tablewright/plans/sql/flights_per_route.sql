SELECT rtrim(origin_airport) AS origin_airport, rtrim(destination_airport) AS destination_airport, count(*)::BIGINT AS flights
FROM flights GROUP BY 1, 2
