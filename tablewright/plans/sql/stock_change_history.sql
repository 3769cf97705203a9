SELECT product_id, stmt_seq, changed_at, changed_by,
       struct_extract("old", 'stock_quantity') AS old_stock,
       struct_extract("new", 'stock_quantity') AS new_stock,
       CAST(struct_extract("new", 'stock_quantity') AS BIGINT)
         - CAST(struct_extract("old", 'stock_quantity') AS BIGINT) AS delta
FROM (SELECT DISTINCT ON (change_id) * FROM product_changes)
WHERE op = 'UPDATE'
  AND struct_extract("old", 'stock_quantity') IS DISTINCT FROM struct_extract("new", 'stock_quantity')
