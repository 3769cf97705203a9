WITH
us AS (SELECT DISTINCT * FROM users),
us_r AS (SELECT *, (username IS NULL OR coalesce(length(rtrim(username)) > 50, FALSE) OR coalesce(id IN (SELECT id FROM us GROUP BY id HAVING count(*) > 1), FALSE)
                    OR coalesce(username IN (SELECT username FROM us WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1), FALSE)) AS bad FROM us),
po AS (SELECT DISTINCT * FROM posts),
po_r AS (SELECT *, (user_id IS NULL OR title IS NULL OR coalesce(length(rtrim(title)) > 255, FALSE) OR coalesce(id IN (SELECT id FROM po GROUP BY id HAVING count(*) > 1), FALSE)
                    OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM us_r WHERE NOT bad))) AS bad FROM po),
co AS (SELECT DISTINCT * FROM comments),
co_r AS (SELECT *, (post_id IS NULL OR user_id IS NULL OR comment IS NULL OR coalesce(id IN (SELECT id FROM co GROUP BY id HAVING count(*) > 1), FALSE)
                    OR (post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM po_r WHERE NOT bad))
                    OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM us_r WHERE NOT bad))) AS bad FROM co)
SELECT 'users' AS table_name, (SELECT count(*) FROM users)::BIGINT AS rows_read, count(*)::BIGINT AS rows_distinct,
       count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM us_r
UNION ALL SELECT 'posts', (SELECT count(*) FROM posts), count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM po_r
UNION ALL SELECT 'comments', (SELECT count(*) FROM comments), count(*), count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM co_r
