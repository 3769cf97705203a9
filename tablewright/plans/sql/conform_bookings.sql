SELECT booking_id, flight_id, passenger_id, booking_date,
       CASE WHEN length(seat_number) > 4 AND length(rtrim(seat_number)) <= 4 THEN left(seat_number, 4) ELSE seat_number END AS seat_number,
       CASE WHEN length(status) > 20 AND length(rtrim(status)) <= 20 THEN left(status, 20) ELSE status END AS status
FROM bookings
