WITH f AS (SELECT DISTINCT * FROM flights), b AS (SELECT DISTINCT * FROM bookings), c AS (SELECT DISTINCT * FROM comments),
ways AS (
    SELECT 'airlines' AS up, airline_id::VARCHAR AS k, 'flights' AS down, flight_id AS id FROM f
    UNION SELECT 'airports', rtrim(origin_airport), 'flights', flight_id FROM f
    UNION SELECT 'airports', rtrim(destination_airport), 'flights', flight_id FROM f
    UNION SELECT 'flights', flight_id::VARCHAR, 'bookings', booking_id FROM b
    UNION SELECT 'passengers', passenger_id::VARCHAR, 'bookings', booking_id FROM b
    UNION SELECT 'airlines', airline_id::VARCHAR, 'bookings', booking_id FROM b JOIN f USING (flight_id)
    UNION SELECT 'airports', rtrim(origin_airport), 'bookings', booking_id FROM b JOIN f USING (flight_id)
    UNION SELECT 'airports', rtrim(destination_airport), 'bookings', booking_id FROM b JOIN f USING (flight_id)
    UNION SELECT 'users', user_id::VARCHAR, 'posts', id FROM posts
    UNION SELECT 'users', user_id::VARCHAR, 'comments', id FROM c
    UNION SELECT 'posts', post_id::VARCHAR, 'comments', id FROM c
    UNION SELECT 'users', p.user_id::VARCHAR, 'comments', c.id FROM c JOIN posts p ON c.post_id = p.id
),
named AS (
    SELECT 'airlines' AS up, airline_id::VARCHAR AS k, airline_id::VARCHAR AS row_key FROM airlines
    UNION SELECT 'airports', rtrim(airport_code), airport_code FROM airports
    UNION SELECT 'flights', flight_id::VARCHAR, flight_id::VARCHAR FROM flights
    UNION SELECT 'passengers', passenger_id::VARCHAR, passenger_id::VARCHAR FROM passengers
    UNION SELECT 'users', id::VARCHAR, id::VARCHAR FROM users
    UNION SELECT 'posts', id::VARCHAR, id::VARCHAR FROM posts
)
SELECT up AS table_name, row_key, down AS dependent_table, count(*) AS dependents
FROM ways JOIN named USING (up, k) GROUP BY ALL
