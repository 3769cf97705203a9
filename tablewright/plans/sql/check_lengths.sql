SELECT 'airlines' AS table_name, 'airline_name' AS column_name, CAST(airline_id AS VARCHAR) AS row_key, length(rtrim(airline_name))::INTEGER AS chars FROM (SELECT DISTINCT * FROM airlines) WHERE length(rtrim(airline_name)) > 100
UNION ALL
SELECT 'airlines' AS table_name, 'headquarters' AS column_name, CAST(airline_id AS VARCHAR) AS row_key, length(rtrim(headquarters))::INTEGER AS chars FROM (SELECT DISTINCT * FROM airlines) WHERE length(rtrim(headquarters)) > 100
UNION ALL
SELECT 'airports' AS table_name, 'airport_code' AS column_name, CAST(airport_code AS VARCHAR) AS row_key, length(rtrim(airport_code))::INTEGER AS chars FROM (SELECT DISTINCT * FROM airports) WHERE length(rtrim(airport_code)) > 3
UNION ALL
SELECT 'airports' AS table_name, 'airport_name' AS column_name, CAST(airport_code AS VARCHAR) AS row_key, length(rtrim(airport_name))::INTEGER AS chars FROM (SELECT DISTINCT * FROM airports) WHERE length(rtrim(airport_name)) > 100
UNION ALL
SELECT 'airports' AS table_name, 'city' AS column_name, CAST(airport_code AS VARCHAR) AS row_key, length(rtrim(city))::INTEGER AS chars FROM (SELECT DISTINCT * FROM airports) WHERE length(rtrim(city)) > 100
UNION ALL
SELECT 'airports' AS table_name, 'country' AS column_name, CAST(airport_code AS VARCHAR) AS row_key, length(rtrim(country))::INTEGER AS chars FROM (SELECT DISTINCT * FROM airports) WHERE length(rtrim(country)) > 100
UNION ALL
SELECT 'flights' AS table_name, 'flight_number' AS column_name, CAST(flight_id AS VARCHAR) AS row_key, length(rtrim(flight_number))::INTEGER AS chars FROM (SELECT DISTINCT * FROM flights) WHERE length(rtrim(flight_number)) > 10
UNION ALL
SELECT 'flights' AS table_name, 'origin_airport' AS column_name, CAST(flight_id AS VARCHAR) AS row_key, length(rtrim(origin_airport))::INTEGER AS chars FROM (SELECT DISTINCT * FROM flights) WHERE length(rtrim(origin_airport)) > 3
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport' AS column_name, CAST(flight_id AS VARCHAR) AS row_key, length(rtrim(destination_airport))::INTEGER AS chars FROM (SELECT DISTINCT * FROM flights) WHERE length(rtrim(destination_airport)) > 3
UNION ALL
SELECT 'passengers' AS table_name, 'first_name' AS column_name, CAST(passenger_id AS VARCHAR) AS row_key, length(rtrim(first_name))::INTEGER AS chars FROM (SELECT DISTINCT * FROM passengers) WHERE length(rtrim(first_name)) > 50
UNION ALL
SELECT 'passengers' AS table_name, 'last_name' AS column_name, CAST(passenger_id AS VARCHAR) AS row_key, length(rtrim(last_name))::INTEGER AS chars FROM (SELECT DISTINCT * FROM passengers) WHERE length(rtrim(last_name)) > 50
UNION ALL
SELECT 'passengers' AS table_name, 'email' AS column_name, CAST(passenger_id AS VARCHAR) AS row_key, length(rtrim(email))::INTEGER AS chars FROM (SELECT DISTINCT * FROM passengers) WHERE length(rtrim(email)) > 100
UNION ALL
SELECT 'bookings' AS table_name, 'seat_number' AS column_name, CAST(booking_id AS VARCHAR) AS row_key, length(rtrim(seat_number))::INTEGER AS chars FROM (SELECT DISTINCT * FROM bookings) WHERE length(rtrim(seat_number)) > 4
UNION ALL
SELECT 'bookings' AS table_name, 'status' AS column_name, CAST(booking_id AS VARCHAR) AS row_key, length(rtrim(status))::INTEGER AS chars FROM (SELECT DISTINCT * FROM bookings) WHERE length(rtrim(status)) > 20
UNION ALL
SELECT 'booking_requests' AS table_name, 'seat_number' AS column_name, CAST(request_id AS VARCHAR) AS row_key, length(rtrim(seat_number))::INTEGER AS chars FROM (SELECT DISTINCT * FROM booking_requests) WHERE length(rtrim(seat_number)) > 4
UNION ALL
SELECT 'users' AS table_name, 'username' AS column_name, CAST(id AS VARCHAR) AS row_key, length(rtrim(username))::INTEGER AS chars FROM (SELECT DISTINCT * FROM users) WHERE length(rtrim(username)) > 50
UNION ALL
SELECT 'posts' AS table_name, 'title' AS column_name, CAST(id AS VARCHAR) AS row_key, length(rtrim(title))::INTEGER AS chars FROM (SELECT DISTINCT * FROM posts) WHERE length(rtrim(title)) > 255
