SELECT p.id AS post_id, p.title, p.user_id, u.username FROM posts p LEFT JOIN users u ON u.id = p.user_id
