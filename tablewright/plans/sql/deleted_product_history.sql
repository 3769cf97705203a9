SELECT product_id, timezone('UTC', changed_at) AS deleted_at, changed_by AS deleted_by,
       struct_extract("old", 'name') AS last_name, struct_extract("old", 'price') AS last_price
FROM (SELECT DISTINCT * FROM product_changes) WHERE op = 'DELETE'
