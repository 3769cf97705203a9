SELECT id, username, holders FROM (
    SELECT id, username, count(*) OVER (PARTITION BY username)::BIGINT AS holders FROM users WHERE username IS NOT NULL)
WHERE holders > 1
