SELECT 'airlines' AS table_name, CAST(airline_id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM airlines GROUP BY airline_id HAVING count(*) > 1 OR airline_id IS NULL
UNION ALL
SELECT 'airports' AS table_name, CAST(airport_code AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM airports GROUP BY airport_code HAVING count(*) > 1 OR airport_code IS NULL
UNION ALL
SELECT 'flights' AS table_name, CAST(flight_id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM flights GROUP BY flight_id HAVING count(*) > 1 OR flight_id IS NULL
UNION ALL
SELECT 'passengers' AS table_name, CAST(passenger_id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM passengers GROUP BY passenger_id HAVING count(*) > 1 OR passenger_id IS NULL
UNION ALL
SELECT 'bookings' AS table_name, CAST(booking_id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM bookings GROUP BY booking_id HAVING count(*) > 1 OR booking_id IS NULL
UNION ALL
SELECT 'booking_requests' AS table_name, CAST(request_id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM booking_requests GROUP BY request_id HAVING count(*) > 1 OR request_id IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'product_changes' AS table_name, CAST(change_id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM product_changes GROUP BY change_id HAVING count(*) > 1 OR change_id IS NULL
UNION ALL
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM users GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'posts' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM posts GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'comments' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM comments GROUP BY id HAVING count(*) > 1 OR id IS NULL
