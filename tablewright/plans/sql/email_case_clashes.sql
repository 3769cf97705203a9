WITH k AS (SELECT passenger_id, email, lower(trim(email)) AS normalized FROM passengers WHERE email IS NOT NULL),
g AS (SELECT normalized, count(*)::BIGINT AS holders, count(DISTINCT email)::BIGINT AS spellings
      FROM k GROUP BY normalized HAVING count(DISTINCT email) > 1)
SELECT k.passenger_id, k.email, k.normalized, g.holders, g.spellings FROM k JOIN g USING (normalized)
