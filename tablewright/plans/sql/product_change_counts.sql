WITH RECURSIVE c AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stmt_seq) AS rn
    FROM (SELECT DISTINCT * FROM product_changes) 
),
ks AS (SELECT product_id FROM products UNION SELECT product_id FROM c),
s AS (
    SELECT k.product_id, 0::BIGINT AS rn, p.product_id IS NOT NULL AS present, p.name, p.description,
           p.price, p.stock_quantity, p.created_at, p.last_modified
    FROM ks k LEFT JOIN products p USING (product_id)
    UNION ALL
    SELECT s.product_id, c.rn,
           CASE WHEN c.op = 'INSERT' THEN TRUE WHEN c.op = 'DELETE' THEN FALSE ELSE s.present END,
           CASE WHEN (c.op = 'INSERT' AND NOT s.present) OR (c.op = 'UPDATE' AND s.present)
                THEN struct_extract(c."new", 'name') ELSE s.name END,
           CASE WHEN (c.op = 'INSERT' AND NOT s.present) OR (c.op = 'UPDATE' AND s.present)
                THEN struct_extract(c."new", 'description') ELSE s.description END,
           CASE WHEN (c.op = 'INSERT' AND NOT s.present) OR (c.op = 'UPDATE' AND s.present)
                THEN struct_extract(c."new", 'price') ELSE s.price END,
           CASE WHEN (c.op = 'INSERT' AND NOT s.present) OR (c.op = 'UPDATE' AND s.present)
                THEN struct_extract(c."new", 'stock_quantity') ELSE s.stock_quantity END,
           CASE WHEN c.op = 'INSERT' AND NOT s.present THEN c.changed_at ELSE s.created_at END,
           CASE WHEN (c.op = 'INSERT' AND NOT s.present) OR (c.op = 'UPDATE' AND s.present)
                THEN c.changed_at ELSE s.last_modified END
    FROM s JOIN c ON c.product_id = s.product_id AND c.rn = s.rn + 1
),
final AS (
    SELECT * FROM s QUALIFY rn = max(rn) OVER (PARTITION BY product_id)
), audit AS (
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
),
counts AS (SELECT product_id, count(*) AS n FROM audit GROUP BY product_id)
SELECT coalesce(f.product_id, a.product_id) AS product_id, f.product_id IS NOT NULL AS in_table,
       coalesce(a.n, 0)::BIGINT AS audit_rows
FROM (SELECT product_id FROM final WHERE present) f FULL JOIN counts a USING (product_id)
