SELECT 'airlines' AS table_name, 'airline_name' AS column_name, airline_id AS row_id FROM (SELECT DISTINCT * FROM airlines) WHERE airline_name IS NULL
UNION ALL
SELECT 'flights' AS table_name, 'flight_number' AS column_name, flight_id AS row_id FROM (SELECT DISTINCT * FROM flights) WHERE flight_number IS NULL
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, product_id AS row_id FROM (SELECT DISTINCT * FROM products) WHERE name IS NULL
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, product_id AS row_id FROM (SELECT DISTINCT * FROM products) WHERE price IS NULL
UNION ALL
SELECT 'products' AS table_name, 'stock_quantity' AS column_name, product_id AS row_id FROM (SELECT DISTINCT * FROM products) WHERE stock_quantity IS NULL
UNION ALL
SELECT 'users' AS table_name, 'username' AS column_name, id AS row_id FROM (SELECT DISTINCT * FROM users) WHERE username IS NULL
UNION ALL
SELECT 'posts' AS table_name, 'user_id' AS column_name, id AS row_id FROM (SELECT DISTINCT * FROM posts) WHERE user_id IS NULL
UNION ALL
SELECT 'posts' AS table_name, 'title' AS column_name, id AS row_id FROM (SELECT DISTINCT * FROM posts) WHERE title IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'post_id' AS column_name, id AS row_id FROM (SELECT DISTINCT * FROM comments) WHERE post_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'user_id' AS column_name, id AS row_id FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'comment' AS column_name, id AS row_id FROM (SELECT DISTINCT * FROM comments) WHERE comment IS NULL
