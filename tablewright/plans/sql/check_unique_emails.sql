SELECT passenger_id, email, holders FROM (
    SELECT passenger_id, email, count(*) OVER (PARTITION BY email)::BIGINT AS holders FROM passengers WHERE email IS NOT NULL)
WHERE holders > 1
