WITH audit AS (
    SELECT stmt_seq, product_id, op AS change_type,
           CASE WHEN op <> 'INSERT' THEN struct_extract("old", 'name') END AS old_name,
           CASE WHEN op <> 'DELETE' THEN struct_extract("new", 'name') END AS new_name,
           CASE WHEN op <> 'INSERT' THEN struct_extract("old", 'price') END AS old_price,
           CASE WHEN op <> 'DELETE' THEN struct_extract("new", 'price') END AS new_price,
           timezone('UTC', changed_at) AS change_timestamp, changed_by AS db_user
    FROM (SELECT DISTINCT * FROM product_changes)
    WHERE op IN ('INSERT', 'DELETE')
       OR (op = 'UPDATE' AND (struct_extract("old", 'name') IS DISTINCT FROM struct_extract("new", 'name')
                              OR struct_extract("old", 'price') IS DISTINCT FROM struct_extract("new", 'price')))
),
log AS (
    SELECT row_number() OVER (ORDER BY stmt_seq, product_id) AS audit_id, product_id, change_type,
           old_name, new_name, old_price, new_price, change_timestamp, db_user
    FROM audit
)
SELECT * FROM audit WHERE change_type = 'DELETE'
