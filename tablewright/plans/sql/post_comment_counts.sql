SELECT p.id AS post_id, count(c.id)::BIGINT AS comments
FROM posts p LEFT JOIN (SELECT DISTINCT * FROM comments) c ON c.post_id = p.id GROUP BY p.id
