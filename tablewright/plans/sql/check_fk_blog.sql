WITH c AS (SELECT DISTINCT * FROM comments)
SELECT 'posts' AS table_name, id AS row_id, 'user_id' AS column_name, user_id AS value FROM posts p
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.user_id)
UNION ALL
SELECT 'comments', id, 'post_id', post_id FROM c
WHERE post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = c.post_id)
UNION ALL
SELECT 'comments', id, 'user_id', user_id FROM c
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.user_id)
