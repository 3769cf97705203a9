WITH events AS (
    SELECT product_id, -1 AS seq, 0 AS id, 'START' AS op, NULL::STRUCT(name VARCHAR, description VARCHAR, price DECIMAL(10, 2), stock_quantity INTEGER) AS was,
           {'name': name, 'description': description, 'price': price, 'stock_quantity': stock_quantity} AS image
    FROM products
    UNION ALL
    SELECT product_id, stmt_seq, change_id, op, "old",
           CASE WHEN op <> 'DELETE' THEN {'name': struct_extract("new", 'name'), 'description': struct_extract("new", 'description'),
                                          'price': struct_extract("new", 'price'), 'stock_quantity': struct_extract("new", 'stock_quantity')} END
    FROM (SELECT DISTINCT ON (change_id) * FROM product_changes)
),
states AS (
    SELECT *, CASE WHEN last_value(CASE WHEN op <> 'UPDATE' THEN op END IGNORE NULLS) OVER w <> 'DELETE'
                   THEN last_value(image IGNORE NULLS) OVER w END AS state
    FROM events
    WINDOW w AS (PARTITION BY product_id ORDER BY seq, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT id AS change_id, product_id, op, state IS NOT NULL AS present,
           list_filter([
               CASE WHEN struct_extract(was, 'description') IS DISTINCT FROM struct_extract(state, 'description') THEN 'description' END,
               CASE WHEN struct_extract(was, 'name') IS DISTINCT FROM struct_extract(state, 'name') THEN 'name' END,
               CASE WHEN struct_extract(was, 'price') IS DISTINCT FROM struct_extract(state, 'price') THEN 'price' END,
               CASE WHEN struct_extract(was, 'stock_quantity') IS DISTINCT FROM struct_extract(state, 'stock_quantity') THEN 'stock_quantity' END
           ], lambda x: x IS NOT NULL) AS columns
    FROM states WHERE op <> 'START'
)
SELECT change_id, product_id,
       CASE WHEN op = 'INSERT' THEN 'exists' WHEN NOT present THEN 'missing' ELSE 'differs' END AS conflict,
       CASE WHEN op <> 'INSERT' AND present THEN columns ELSE [] END AS differing
FROM judged
WHERE CASE WHEN op = 'INSERT' THEN present ELSE NOT present OR len(columns) > 0 END
