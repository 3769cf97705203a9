WITH events AS (
    SELECT product_id, -1 AS seq, 0 AS id, 'START' AS op, {'name': name, 'price': price} AS image,
           NULL::TIMESTAMPTZ AS since
    FROM products
    UNION ALL
    SELECT product_id, stmt_seq, change_id, op,
           CASE WHEN op <> 'DELETE' THEN {'name': struct_extract("new", 'name'), 'price': struct_extract("new", 'price')} END,
           changed_at
    FROM (SELECT DISTINCT ON (change_id) * FROM product_changes)
),
states AS (
    SELECT product_id, seq, id, since,
           CASE WHEN last_value(CASE WHEN op <> 'UPDATE' THEN op END IGNORE NULLS) OVER w <> 'DELETE'
                THEN last_value(image IGNORE NULLS) OVER w END AS state
    FROM events WINDOW w AS (PARTITION BY product_id ORDER BY seq, id)
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY seq, id)
),
dated AS (SELECT *, lead(since) OVER (PARTITION BY product_id ORDER BY seq, id) AS ended FROM turns)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY seq, id) AS version,
       struct_extract(state, 'name') AS name, struct_extract(state, 'price') AS price,
       timezone('UTC', since) AS valid_from, timezone('UTC', ended) AS valid_to
FROM dated WHERE state IS NOT NULL
