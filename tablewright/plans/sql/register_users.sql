WITH asked AS (
    SELECT id, CASE WHEN length(username) > 50 AND trim(substr(username, 51)) = '' THEN substr(username, 1, 50)
                    ELSE username END AS username
    FROM users
),
first_takers AS (SELECT username, min(id) AS signup_id FROM asked WHERE length(username) <= 50 GROUP BY username)
SELECT row_number() OVER (ORDER BY signup_id) AS id, signup_id, username,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at
FROM first_takers
