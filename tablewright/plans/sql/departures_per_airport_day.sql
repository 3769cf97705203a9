SELECT rtrim(origin_airport) AS origin_airport, CAST(departure_time AS DATE) AS departure_date, count(*)::BIGINT AS flights
FROM flights GROUP BY 1, 2
