SELECT product_id, name FROM products WHERE name IS DISTINCT FROM 'Deluxe Flange' OR name IS NULL
