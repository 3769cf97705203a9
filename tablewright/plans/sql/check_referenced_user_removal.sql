WITH removed AS (SELECT id FROM users WHERE username IS NULL OR length(rtrim(username)) > 50)
SELECT 'posts' AS table_name, id AS row_id, user_id FROM posts WHERE user_id IN (SELECT id FROM removed)
UNION ALL
SELECT 'comments', id, user_id FROM (SELECT DISTINCT * FROM comments) WHERE user_id IN (SELECT id FROM removed)
