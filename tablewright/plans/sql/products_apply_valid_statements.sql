WITH feed AS (SELECT DISTINCT * FROM product_changes),
refused AS (
    SELECT stmt_seq FROM feed
    WHERE op <> 'DELETE'
      AND (struct_extract("new", 'name') IS NULL OR struct_extract("new", 'price') IS NULL
           OR struct_extract("new", 'stock_quantity') IS NULL OR struct_extract("new", 'price') < 0
           OR struct_extract("new", 'stock_quantity') < 0)
),
c AS (SELECT * FROM feed WHERE stmt_seq NOT IN (SELECT stmt_seq FROM refused)),
life AS (SELECT * FROM c WHERE op <> 'UPDATE' QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY stmt_seq DESC) = 1),
edit AS (SELECT * FROM c WHERE op = 'UPDATE' QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY stmt_seq DESC) = 1),
base AS (
    SELECT product_id, name, description, price, stock_quantity, created_at, last_modified, -1 AS seq
    FROM products WHERE product_id NOT IN (SELECT product_id FROM life)
    UNION ALL
    SELECT product_id, struct_extract("new", 'name'), struct_extract("new", 'description'), struct_extract("new", 'price'),
           struct_extract("new", 'stock_quantity'), changed_at, changed_at, stmt_seq
    FROM life WHERE op = 'INSERT'
)
SELECT b.product_id,
       CASE WHEN e.stmt_seq > b.seq THEN struct_extract(e."new", 'name') ELSE b.name END AS name,
       CASE WHEN e.stmt_seq > b.seq THEN struct_extract(e."new", 'description') ELSE b.description END AS description,
       CASE WHEN e.stmt_seq > b.seq THEN struct_extract(e."new", 'price') ELSE b.price END AS price,
       CASE WHEN e.stmt_seq > b.seq THEN struct_extract(e."new", 'stock_quantity') ELSE b.stock_quantity END AS stock_quantity,
       timezone('UTC', b.created_at) AS created_at,
       timezone('UTC', CASE WHEN e.stmt_seq > b.seq THEN e.changed_at ELSE b.last_modified END) AS last_modified
FROM base b LEFT JOIN edit e USING (product_id)
