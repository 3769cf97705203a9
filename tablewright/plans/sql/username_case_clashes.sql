WITH k AS (SELECT id, username, lower(trim(username)) AS normalized FROM users WHERE username IS NOT NULL),
g AS (SELECT normalized, count(*)::BIGINT AS holders, count(DISTINCT username)::BIGINT AS spellings
      FROM k GROUP BY normalized HAVING count(DISTINCT username) > 1)
SELECT k.id, k.username, k.normalized, g.holders, g.spellings FROM k JOIN g USING (normalized)
