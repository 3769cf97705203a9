SELECT c.id AS comment_id, c.post_id, c.created_at AS comment_created_at, p.created_at AS post_created_at
FROM (SELECT DISTINCT * FROM comments) c JOIN posts p ON p.id = c.post_id WHERE c.created_at < p.created_at
