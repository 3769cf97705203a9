WITH kept AS (
    SELECT passenger_id,
           CASE WHEN trim(email) <> '' THEN min(passenger_id) OVER (PARTITION BY lower(trim(email)))
                ELSE passenger_id END AS kept_id
    FROM passengers
)
SELECT b.booking_id, b.passenger_id AS old_passenger_id, coalesce(k.kept_id, b.passenger_id) AS passenger_id
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN kept k USING (passenger_id)
