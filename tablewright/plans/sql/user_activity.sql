SELECT u.id AS user_id,
       (SELECT count(*) FROM posts p WHERE p.user_id = u.id)::BIGINT AS posts,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM comments) c WHERE c.user_id = u.id)::BIGINT AS comments
FROM users u
