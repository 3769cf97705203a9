WITH feed AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', changed_at))::DATE AS load_month, change_id, stmt_seq, product_id,
           op <> 'UPDATE' OR struct_extract("old", 'name') IS DISTINCT FROM struct_extract("new", 'name')
           OR struct_extract("old", 'price') IS DISTINCT FROM struct_extract("new", 'price') AS logged
    FROM product_changes
),
numbered AS (
    SELECT *, CASE WHEN logged THEN row_number() OVER (PARTITION BY logged ORDER BY load_month, stmt_seq, product_id) END AS audit_id
    FROM feed
)
SELECT load_month, count(audit_id) AS audit_rows, min(audit_id) AS first_audit_id, max(audit_id) AS last_audit_id
FROM numbered GROUP BY load_month
