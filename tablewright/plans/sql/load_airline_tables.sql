WITH
al AS (SELECT airline_id, CASE WHEN length(airline_name) > 100 AND length(rtrim(airline_name)) <= 100 THEN left(airline_name, 100) ELSE airline_name END AS airline_name, CASE WHEN length(headquarters) > 100 AND length(rtrim(headquarters)) <= 100 THEN left(headquarters, 100) ELSE headquarters END AS headquarters
       FROM (SELECT DISTINCT * FROM airlines)),
al_r AS (SELECT *, (airline_name IS NULL OR coalesce(length(rtrim(airline_name)) > 100, FALSE) OR coalesce(length(rtrim(headquarters)) > 100, FALSE)
                    OR coalesce(airline_id IN (SELECT airline_id FROM al GROUP BY airline_id HAVING count(*) > 1), FALSE)) AS bad FROM al),
ap AS (SELECT CASE WHEN length(airport_code) > 3 AND length(rtrim(airport_code)) <= 3 THEN left(airport_code, 3) WHEN length(airport_code) < 3 THEN rpad(airport_code, 3, ' ') ELSE airport_code END AS airport_code, CASE WHEN length(airport_name) > 100 AND length(rtrim(airport_name)) <= 100 THEN left(airport_name, 100) ELSE airport_name END AS airport_name,
              CASE WHEN length(city) > 100 AND length(rtrim(city)) <= 100 THEN left(city, 100) ELSE city END AS city, CASE WHEN length(country) > 100 AND length(rtrim(country)) <= 100 THEN left(country, 100) ELSE country END AS country FROM (SELECT DISTINCT * FROM airports)),
ap_r AS (SELECT *, (coalesce(length(rtrim(airport_code)) > 3, FALSE) OR coalesce(length(rtrim(airport_name)) > 100, FALSE) OR coalesce(length(rtrim(city)) > 100, FALSE)
                    OR coalesce(length(rtrim(country)) > 100, FALSE) OR coalesce(airport_code IN (SELECT airport_code FROM ap GROUP BY airport_code HAVING count(*) > 1), FALSE)) AS bad FROM ap),
fl AS (SELECT flight_id, CASE WHEN length(flight_number) > 10 AND length(rtrim(flight_number)) <= 10 THEN left(flight_number, 10) ELSE flight_number END AS flight_number, airline_id,
              CASE WHEN length(origin_airport) > 3 AND length(rtrim(origin_airport)) <= 3 THEN left(origin_airport, 3) WHEN length(origin_airport) < 3 THEN rpad(origin_airport, 3, ' ') ELSE origin_airport END AS origin_airport, CASE WHEN length(destination_airport) > 3 AND length(rtrim(destination_airport)) <= 3 THEN left(destination_airport, 3) WHEN length(destination_airport) < 3 THEN rpad(destination_airport, 3, ' ') ELSE destination_airport END AS destination_airport
       FROM (SELECT DISTINCT * FROM flights)),
fl_r AS (SELECT *, (flight_number IS NULL OR coalesce(length(rtrim(flight_number)) > 10, FALSE) OR coalesce(length(rtrim(origin_airport)) > 3, FALSE)
                    OR coalesce(length(rtrim(destination_airport)) > 3, FALSE) OR coalesce(flight_id IN (SELECT flight_id FROM fl GROUP BY flight_id HAVING count(*) > 1), FALSE)
                    OR (airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM al_r WHERE NOT bad))
                    OR (origin_airport IS NOT NULL AND rtrim(origin_airport) NOT IN (SELECT rtrim(airport_code) FROM ap_r WHERE NOT bad))
                    OR (destination_airport IS NOT NULL AND rtrim(destination_airport) NOT IN (SELECT rtrim(airport_code) FROM ap_r WHERE NOT bad))
                   ) AS bad FROM fl),
pa AS (SELECT passenger_id, CASE WHEN length(first_name) > 50 AND length(rtrim(first_name)) <= 50 THEN left(first_name, 50) ELSE first_name END AS first_name, CASE WHEN length(last_name) > 50 AND length(rtrim(last_name)) <= 50 THEN left(last_name, 50) ELSE last_name END AS last_name,
              CASE WHEN length(email) > 100 AND length(rtrim(email)) <= 100 THEN left(email, 100) ELSE email END AS email FROM (SELECT DISTINCT * FROM passengers)),
pa_r AS (SELECT *, (coalesce(length(rtrim(first_name)) > 50, FALSE) OR coalesce(length(rtrim(last_name)) > 50, FALSE) OR coalesce(length(rtrim(email)) > 100, FALSE)
                    OR coalesce(passenger_id IN (SELECT passenger_id FROM pa GROUP BY passenger_id HAVING count(*) > 1), FALSE)
                    OR coalesce(email IN (SELECT email FROM pa WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), FALSE)) AS bad FROM pa),
bk AS (SELECT booking_id, flight_id, passenger_id, CASE WHEN length(seat_number) > 4 AND length(rtrim(seat_number)) <= 4 THEN left(seat_number, 4) ELSE seat_number END AS seat_number, CASE WHEN length(status) > 20 AND length(rtrim(status)) <= 20 THEN left(status, 20) ELSE status END AS status
       FROM (SELECT DISTINCT * FROM bookings)),
bk_r AS (SELECT *, (coalesce(length(rtrim(seat_number)) > 4, FALSE) OR coalesce(length(rtrim(status)) > 20, FALSE)
                    OR coalesce(status NOT IN ('Confirmed', 'Cancelled', 'Waitlisted'), FALSE)
                    OR coalesce(booking_id IN (SELECT booking_id FROM bk GROUP BY booking_id HAVING count(*) > 1), FALSE)
                    OR (flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM fl_r WHERE NOT bad))
                    OR (passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT passenger_id FROM pa_r WHERE NOT bad))
                   ) AS bad FROM bk)
SELECT 'airlines' AS table_name, (SELECT count(*) FROM airlines)::BIGINT AS rows_read, count(*)::BIGINT AS rows_distinct,
       count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM al_r
UNION ALL SELECT 'airports', (SELECT count(*) FROM airports), count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ap_r
UNION ALL SELECT 'flights', (SELECT count(*) FROM flights), count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM fl_r
UNION ALL SELECT 'passengers', (SELECT count(*) FROM passengers), count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM pa_r
UNION ALL SELECT 'bookings', (SELECT count(*) FROM bookings), count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM bk_r
