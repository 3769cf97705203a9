WITH feed AS (
    SELECT DISTINCT ON (change_id) * FROM product_changes WHERE changed_by IS DISTINCT FROM 'price_bot'
),
setters AS (
    SELECT product_id, stmt_seq, change_id, c.name AS col, c.new_value AS v
    FROM feed, unnest([
        {'name': 'name', 'old_value': struct_extract("old", 'name'), 'new_value': struct_extract("new", 'name')},
        {'name': 'description', 'old_value': struct_extract("old", 'description'), 'new_value': struct_extract("new", 'description')},
        {'name': 'price', 'old_value': struct_extract("old", 'price')::VARCHAR, 'new_value': struct_extract("new", 'price')::VARCHAR},
        {'name': 'stock', 'old_value': struct_extract("old", 'stock_quantity')::VARCHAR, 'new_value': struct_extract("new", 'stock_quantity')::VARCHAR}
    ]) AS u(c)
    WHERE op = 'INSERT' OR (op = 'UPDATE' AND c.old_value IS DISTINCT FROM c.new_value)
    UNION ALL
    SELECT product_id, -1, 0, unnest(['name', 'description', 'price', 'stock']),
           unnest([name, description, price::VARCHAR, stock_quantity::VARCHAR])
    FROM products
),
latest AS (
    SELECT product_id, col, v FROM setters
    QUALIFY row_number() OVER (PARTITION BY product_id, col ORDER BY stmt_seq DESC, change_id DESC) = 1
),
life AS (
    SELECT product_id, op FROM (
        SELECT product_id, stmt_seq, change_id, op FROM feed WHERE op <> 'UPDATE'
        UNION ALL SELECT product_id, -1, 0, 'INSERT' FROM products)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY stmt_seq DESC, change_id DESC) = 1
)
SELECT product_id, max(v) FILTER (col = 'name') AS name, max(v) FILTER (col = 'description') AS description,
       max(v) FILTER (col = 'price')::DECIMAL(10, 2) AS price, max(v) FILTER (col = 'stock')::INTEGER AS stock_quantity
FROM latest JOIN life USING (product_id) WHERE op = 'INSERT' GROUP BY product_id
