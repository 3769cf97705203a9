SELECT flight_id, base_price FROM flights
WHERE base_price IS NOT NULL AND TRY_CAST(base_price AS DECIMAL(5,2)) IS NULL
