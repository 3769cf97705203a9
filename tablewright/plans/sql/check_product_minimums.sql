SELECT product_id, 'price' AS column_name, CAST(price AS VARCHAR) AS value FROM products WHERE price < 0
UNION ALL
SELECT product_id, 'stock_quantity', CAST(stock_quantity AS VARCHAR) FROM products WHERE stock_quantity < 0
